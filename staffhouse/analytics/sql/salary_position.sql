SELECT emp_id, estado, cidade, salario, rank() OVER (ORDER BY salario DESC) AS posicao_geral,
       rank() OVER (PARTITION BY estado, cidade ORDER BY salario DESC) AS posicao_cidade,
       salario / nullif(avg(salario) OVER (PARTITION BY estado, cidade), 0) AS razao_cidade
FROM {{facts rh_raw}}
