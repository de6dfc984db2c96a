WITH people AS (
    SELECT DISTINCT emp_id, date_of_birth, lower(first_name || ' ' || last_name) AS name
    FROM {{typed rh_raw}} WHERE first_name != '' AND last_name != ''
)
SELECT a.emp_id AS emp_id_a, b.emp_id AS emp_id_b, min(a.name != b.name)::INT AS distance
FROM people a JOIN people b USING (date_of_birth)
WHERE a.emp_id < b.emp_id AND {{within_one_edit name}}
GROUP BY ALL
