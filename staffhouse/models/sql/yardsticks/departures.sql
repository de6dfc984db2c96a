SELECT emp_id, emp_id NOT IN (SELECT emp_id FROM {{employees rh_raw}}) AS departed, coalesce(min(age_in_yrs), 0) AS age,
       coalesce(min(age_in_company), 0) AS tenure, coalesce(min(last_hike_percent), 0) AS last_raise
FROM {{typed rh_prev}}
WHERE emp_id IS NOT NULL
GROUP BY emp_id
ORDER BY emp_id
