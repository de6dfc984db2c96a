SELECT unnest(['emp_id', 'salary', 'date_of_joining', 'date_of_birth', 'age_in_yrs', 'city', 'state']) AS column_name,
       n - unnest(given) AS source_nulls, n - unnest(usable) AS violations
FROM (
    SELECT count(*) AS n,
           [count(raw.emp_id), count(raw.salary), count(raw.date_of_joining), count(raw.date_of_birth),
            count(raw.age_in_yrs), count(raw.city), count(raw.state)] AS given,
           [count(emp_id), count(salary), count(date_of_joining), count(date_of_birth), count(age_in_yrs),
            count(nullif(city, '')), count(nullif(state, ''))] AS usable
    FROM {{typed rh_raw}}
)
