SELECT reason, raw.emp_id, raw.gender, raw.date_of_birth, raw.age_in_yrs, raw.date_of_joining, raw.salary,
       raw.city, raw.state
FROM {{judged rh_raw}}
WHERE reason IS NOT NULL
