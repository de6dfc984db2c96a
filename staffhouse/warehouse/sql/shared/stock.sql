WITH judged AS {{judged $1}},
departed AS (SELECT * FROM judged ANTI JOIN {{typed rh_raw}} USING (emp_id) WHERE emp_id IS NOT NULL)
SELECT camada, count AS stored_rows, CASE camada
    WHEN 'staging' THEN (SELECT count(*) FROM departed)
    WHEN 'fato' THEN (SELECT count(*) - count(reason) FROM departed)
    WHEN 'quarantine' THEN (SELECT count(reason) FROM departed)
    WHEN 'dim_funcionario' THEN (SELECT count(DISTINCT emp_id) FROM departed)
END AS departed_rows
FROM (SELECT * FROM {{layer_counts $1}} UNION ALL SELECT 'quarantine', count(reason) FROM judged)
