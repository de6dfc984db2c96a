SELECT * FROM $1
WHERE {{read_id emp_id}} IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY {{read_id emp_id}} ORDER BY changed_at DESC, change_id DESC) = 1
