WITH upserts AS (SELECT * FROM {{judged rh_changes}} WHERE NOT is_delete), days AS {{days rh_raw}}
SELECT change_id, 'funcionario' AS foreign_key
FROM upserts ANTI JOIN {{employees rh_raw}} USING (emp_id) WHERE emp_id IS NOT NULL
UNION SELECT change_id, 'estado' FROM upserts ANTI JOIN {{states rh_raw}} USING (state) WHERE state != ''
UNION SELECT change_id, 'localizacao'
FROM upserts ANTI JOIN {{locations rh_raw}} USING (city, state) WHERE city != '' AND state != ''
UNION SELECT change_id, 'tempo_admissao'
FROM upserts ANTI JOIN days ON day = date_of_joining WHERE date_of_joining IS NOT NULL
UNION SELECT change_id, 'tempo_nascimento'
FROM upserts ANTI JOIN days ON day = date_of_birth WHERE date_of_birth IS NOT NULL
UNION SELECT change_id, 'genero' FROM upserts WHERE genero IS NULL
UNION SELECT change_id, 'faixa_etaria' FROM upserts WHERE faixa_etaria IS NULL AND age_in_yrs IS NOT NULL
UNION SELECT change_id, 'faixa_salarial' FROM upserts WHERE faixa_salarial IS NULL AND salary IS NOT NULL
