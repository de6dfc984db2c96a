SELECT decil, count(*) AS qtd_funcionarios, min(salario) AS salario_minimo, max(salario) AS salario_maximo,
       {{total salario}} AS folha_total,
       sum(sum(salario)) OVER (ORDER BY decil) / nullif(sum(sum(salario)) OVER (), 0)::DOUBLE AS parcela_acumulada
FROM (SELECT salario, ceil(10 * row_number() OVER (ORDER BY salario) / count(*) OVER ())::INT AS decil
      FROM {{facts rh_raw}})
GROUP BY decil
