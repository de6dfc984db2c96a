SELECT emp_id, idade_anos, tempo_empresa_anos, salario, percentual_ultimo_aumento
FROM {{facts rh_raw}}
WHERE salario > 0 AND tempo_empresa_anos IS NOT NULL AND percentual_ultimo_aumento IS NOT NULL
