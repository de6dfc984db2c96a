SELECT emp_id, count(*) AS source_rows,
       count(DISTINCT [t.name_prefix, t.first_name, t.last_name, t.email, t.ssn]) AS versions,
       count(DISTINCT nullif(t.ssn, '')) AS distinct_ssns,
       bool_and([t.name_prefix, t.first_name, t.last_name, t.email, t.ssn] IS DISTINCT FROM
                [e.name_prefix, e.first_name, e.last_name, e.email, e.ssn]) AS blended
FROM {{typed rh_raw}} t JOIN {{employees rh_raw}} e USING (emp_id)
GROUP BY emp_id
HAVING versions > 1
