WITH RECURSIVE cuts AS (
    SELECT estado, emp_id, salario, (salario * 100)::HUGEINT AS x, 0 AS round_no, false AS removed FROM {{facts rh_raw}}
    UNION ALL
    SELECT * FROM (
        SELECT estado, emp_id, salario, x, round_no + 1, (n * x - s) * (n * x - s) > 9 * (n * q - s * s) AS beyond
        FROM (SELECT *, count(*) OVER w AS n, sum(x) OVER w AS s, sum(x * x) OVER w AS q
              FROM cuts WHERE NOT removed WINDOW w AS (PARTITION BY estado))
    )
    QUALIFY bool_or(beyond) OVER (PARTITION BY estado)
)
SELECT estado, emp_id, salario, round_no FROM cuts WHERE removed
