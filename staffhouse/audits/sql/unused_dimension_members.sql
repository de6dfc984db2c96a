WITH facts AS {{facts rh_raw}}
SELECT 'dim_funcionario' AS dimension, emp_id::VARCHAR AS member, NULL AS state
FROM {{employees rh_raw}} ANTI JOIN facts USING (emp_id)
UNION ALL
SELECT 'dim_estado', state, NULL FROM {{states rh_raw}} ANTI JOIN facts USING (state)
UNION ALL
SELECT 'dim_localizacao', city, state FROM {{locations rh_raw}} ANTI JOIN facts USING (city, state)
UNION ALL
SELECT 'dim_tempo', day::VARCHAR, NULL FROM {{days rh_raw}}
WHERE day NOT IN (SELECT data_admissao FROM facts) AND day NOT IN (SELECT data_nascimento FROM facts)
