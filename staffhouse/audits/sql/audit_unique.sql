SELECT 'emp_id' AS key_name, emp_id, NULL AS city, NULL AS state, count(*) AS occurrences
FROM {{typed rh_raw}} WHERE emp_id IS NOT NULL GROUP BY emp_id HAVING occurrences > 1
UNION ALL
SELECT 'city_state', NULL, city, state, count(DISTINCT [region]) AS occurrences
FROM {{typed rh_raw}} WHERE city != '' AND state != '' GROUP BY city, state HAVING occurrences > 1
