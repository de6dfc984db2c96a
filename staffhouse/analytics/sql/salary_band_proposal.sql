WITH salaries AS (
    SELECT salario, ((salario * 100)::BIGINT + 99999) // 100000 * 1000 AS top FROM {{judged rh_raw}} WHERE salary >= 0
),
bands AS (
    SELECT max(top) AS top, count(*) AS qtd_funcionarios, {{total salario}} AS folha_total
    FROM (SELECT *, 5 * (rank() OVER (ORDER BY top) - 1) // count(*) OVER () AS band FROM salaries)
    GROUP BY band
)
SELECT (rank() OVER (ORDER BY top))::INT AS nivel, (lag(top) OVER (ORDER BY top) + 0.01)::DECIMAL(12, 2) AS valor_min,
       nullif(top, max(top) OVER ())::DECIMAL(12, 2) AS valor_max, qtd_funcionarios, folha_total
FROM bands
