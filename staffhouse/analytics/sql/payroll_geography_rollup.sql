SELECT CASE grouping(regiao, estado, cidade) WHEN 0 THEN 'cidade' WHEN 1 THEN 'estado' WHEN 3 THEN 'regiao'
            ELSE 'pais' END AS nivel,
       pais, regiao, estado, cidade, count(*) AS qtd_funcionarios, {{total salario}} AS folha_total,
       {{mean salario}} AS salario_medio
FROM {{flat rh_raw}}
GROUP BY pais, ROLLUP (regiao, estado, cidade)
