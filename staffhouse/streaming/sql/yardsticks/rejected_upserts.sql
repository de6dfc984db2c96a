SELECT DISTINCT reason, change_id, changed_at, raw.emp_id, raw.gender, raw.date_of_birth, raw.age_in_yrs,
       raw.date_of_joining, raw.salary, raw.city, raw.state
FROM {{judged rh_changes}}
WHERE NOT is_delete AND reason IS NOT NULL
