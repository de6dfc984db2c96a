SELECT emp_id, list_sort(list(DISTINCT [COLUMNS([
    'city', 'date_of_birth', 'date_of_joining', 'email', 'first_name', 'gender', 'last_name', 'salary', 'ssn', 'state'
])]))
FROM {{typed $1}}
WHERE emp_id IS NOT NULL
GROUP BY emp_id
