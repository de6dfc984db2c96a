SELECT row_number() OVER (ORDER BY emp_id) AS funcionario_id, emp_id,
       min(name_prefix) AS name_prefix, min(first_name) AS first_name, min(last_name) AS last_name,
       min(email) AS email, min(ssn) AS ssn, round(min(last_hike_percent), 2)::DECIMAL(5, 2) AS last_hike_percent
FROM {{typed $1}}
WHERE emp_id IS NOT NULL
GROUP BY emp_id
