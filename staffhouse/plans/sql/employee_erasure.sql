WITH erased AS (SELECT DISTINCT {{read_id emp_id}} AS emp_id, true AS gone FROM erasure_requests),
marked AS (SELECT emp_id, reason, salario, gone IS NULL AS stays FROM {{judged rh_raw}} LEFT JOIN erased USING (emp_id)),
everyone AS {{flat rh_raw}},
remaining AS (SELECT * FROM everyone ANTI JOIN erased USING (emp_id))
SELECT role_name AS holder, view_name AS dataset, b.row_count AS rows_before, a.row_count AS rows_after, a.facts, a.payroll
FROM {{granted_figures everyone}} b JOIN {{granted_figures remaining}} a USING (role_name, view_name)
UNION ALL SELECT 'warehouse', 'staging', count(*), count(*) FILTER (stays), NULL, NULL FROM marked
UNION ALL SELECT 'warehouse', 'quarantine', count(reason), count(reason) FILTER (stays), NULL, NULL FROM marked
UNION ALL
SELECT 'warehouse', 'dim_funcionario', count(DISTINCT emp_id), count(DISTINCT emp_id) FILTER (stays), NULL, NULL
FROM marked
UNION ALL
SELECT 'warehouse', 'fato', count(*), count(*) FILTER (stays), count(*) FILTER (stays), {{total if(stays, salario, 0)}}
FROM marked WHERE reason IS NULL
