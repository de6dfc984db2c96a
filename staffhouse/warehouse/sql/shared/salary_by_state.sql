SELECT estado, regiao, count(*) AS qtd_funcionarios, {{mean salario}} AS salario_medio,
       min(salario) AS salario_minimo, max(salario) AS salario_maximo, {{total salario}} AS folha_total
FROM {{flat $1}}
GROUP BY ALL
