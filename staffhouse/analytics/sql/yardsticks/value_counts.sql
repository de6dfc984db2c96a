SELECT name, value, count(*) AS occurrences, (SELECT count(*) FROM rh_raw) AS all_rows
FROM (UNPIVOT (SELECT emp_id::VARCHAR AS emp_id, email, ssn, city, state FROM {{typed rh_raw}}) ON *)
WHERE value != ''
GROUP BY name, value
