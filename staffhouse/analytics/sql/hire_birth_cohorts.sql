SELECT year(data_admissao)::INT AS ano_admissao, (10 * decade(data_nascimento))::INT AS decada_nascimento,
       count(*) AS qtd_funcionarios, {{mean salario}} AS salario_medio,
       avg(data_admissao - data_nascimento) / 365.25 AS idade_media_admissao
FROM {{facts rh_raw}}
GROUP BY ALL
