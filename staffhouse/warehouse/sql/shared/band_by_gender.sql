SELECT faixa_salarial, genero, count(*) AS qtd_funcionarios, {{mean salario}} AS salario_medio
FROM {{facts $1}}
GROUP BY ALL
