SELECT faixa_anterior, faixa_atual, count(*) AS qtd_funcionarios
FROM (SELECT emp_id, arg_max(faixa_salarial, salario) AS faixa_anterior FROM {{facts rh_prev}} GROUP BY emp_id)
FULL JOIN (SELECT emp_id, arg_max(faixa_salarial, salario) AS faixa_atual FROM {{facts rh_raw}} GROUP BY emp_id)
USING (emp_id)
GROUP BY ALL
