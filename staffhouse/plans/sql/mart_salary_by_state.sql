SELECT * FROM {{salary_by_state rh_raw}}
