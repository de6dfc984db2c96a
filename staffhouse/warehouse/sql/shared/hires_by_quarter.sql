SELECT year(data_admissao)::INT AS ano_admissao, quarter(data_admissao)::INT AS trimestre,
       count(*) AS qtd_admissoes, {{mean salario}} AS salario_medio_admissao
FROM {{facts $1}}
GROUP BY ALL
