WITH instants AS (
    SELECT emp_id, changed_at, is_delete, salario, city, state FROM {{judged rh_changes}}
    WHERE emp_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY emp_id, changed_at ORDER BY change_id DESC) = 1
),
turns AS (
    SELECT * FROM instants
    WINDOW w AS (PARTITION BY emp_id ORDER BY changed_at)
    QUALIFY is_delete OR lag(is_delete, 1, true) OVER w OR lag(salario) OVER w IS DISTINCT FROM salario
        OR lag(city) OVER w IS DISTINCT FROM city OR lag(state) OVER w IS DISTINCT FROM state
)
SELECT emp_id, changed_at AS valid_from, lead(changed_at) OVER (PARTITION BY emp_id ORDER BY changed_at) AS valid_to,
       salario, city, state, valid_to IS NULL AS is_current
FROM turns
QUALIFY NOT is_delete
