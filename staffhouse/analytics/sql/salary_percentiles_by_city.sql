SELECT estado, cidade, qtd_funcionarios, p[1] AS p10, p[2] AS p25, p[3] AS p50, p[4] AS p75, p[5] AS p90
FROM (SELECT estado, cidade, count(*) AS qtd_funcionarios,
             quantile_cont(salario::DOUBLE, [0.1, 0.25, 0.5, 0.75, 0.9]) AS p
      FROM {{facts rh_raw}} GROUP BY ALL)
