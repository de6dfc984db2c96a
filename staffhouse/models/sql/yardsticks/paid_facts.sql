SELECT emp_id, estado, salario, ln(salario) AS log_salary, idade_anos, coalesce(tempo_empresa_anos, 0) AS tenure
FROM {{facts rh_raw}}
WHERE salario > 0
