SELECT emp_id, status, if(status = 'changed', differing, NULL) AS changed_columns
FROM (
    SELECT emp_id,
           CASE WHEN p.emp_id IS NULL THEN 'added' WHEN r.emp_id IS NULL THEN 'removed' ELSE 'changed' END AS status,
           concat_ws(',',
               if(p.city != r.city, 'city', NULL),
               if(p.date_of_birth != r.date_of_birth, 'date_of_birth', NULL),
               if(p.date_of_joining != r.date_of_joining, 'date_of_joining', NULL),
               if(p.email != r.email, 'email', NULL),
               if(p.first_name != r.first_name, 'first_name', NULL),
               if(p.gender != r.gender, 'gender', NULL),
               if(p.last_name != r.last_name, 'last_name', NULL),
               if(p.salary != r.salary, 'salary', NULL),
               if(p.ssn != r.ssn, 'ssn', NULL),
               if(p.state != r.state, 'state', NULL)
           ) AS differing
    FROM {{value_sets rh_prev}} p FULL JOIN {{value_sets rh_raw}} r USING (emp_id)
)
WHERE status != 'changed' OR differing != ''
