SELECT emp_id, name_prefix, first_name, last_name, gender, email, date_of_birth, age_in_yrs, weight_in_kgs,
       date_of_joining, age_in_company, salary, last_hike_percent, ssn, city, state, region
FROM {{typed rh_raw}}
