SELECT dense_rank() OVER (ORDER BY state, city) - 1 AS city_no, ln(salario) AS log_salary, gender = 'F' AS feminino,
       idade_anos, tempo_empresa_anos
FROM {{facts rh_raw}}
WHERE gender != 'U' AND salario > 0 AND tempo_empresa_anos IS NOT NULL
