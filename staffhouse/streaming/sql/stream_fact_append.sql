WITH upserts AS (SELECT DISTINCT * FROM rh_changes WHERE NOT is_delete)
SELECT change_id, changed_at, emp_id, city, state, genero_id, faixa_etaria_id, faixa_salarial_id, data_admissao,
       data_nascimento, salario, peso_kg, idade_anos, tempo_empresa_anos, percentual_ultimo_aumento,
       localizacao_id IS NOT NULL AS known_location, l.region AS regiao
FROM {{facts upserts}} LEFT JOIN {{locations rh_raw}} l USING (city, state)
