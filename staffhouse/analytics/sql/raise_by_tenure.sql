SELECT floor(tempo_empresa_anos)::INT AS anos_de_casa, faixa_salarial, count(*) AS qtd_funcionarios,
       count(percentual_ultimo_aumento) AS qtd_com_percentual,
       {{mean percentual_ultimo_aumento}}::DECIMAL(5, 2) AS aumento_medio,
       round(sum(salario * percentual_ultimo_aumento) * 0.01, 2)::DECIMAL(22, 2) AS custo_repeticao
FROM {{facts rh_raw}}
GROUP BY ALL
