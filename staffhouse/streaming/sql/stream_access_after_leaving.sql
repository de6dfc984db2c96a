SELECT DISTINCT change_id, request_id, emp_id, changed_at AS left_at, requested_at, decision = 'allowed' AS allowed
FROM {{typed rh_changes}} JOIN {{requests}} USING (emp_id)
WHERE is_delete AND requested_at > changed_at AND requested_at <= changed_at + INTERVAL 30 DAY
