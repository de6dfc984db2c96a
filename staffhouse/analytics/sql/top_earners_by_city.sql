SELECT estado, cidade, (rank() OVER (PARTITION BY estado, cidade ORDER BY salario DESC))::INT AS posicao,
       cod_funcionario, nome_completo, salario
FROM {{flat rh_raw}}
QUALIFY posicao <= 3
