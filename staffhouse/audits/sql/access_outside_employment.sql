SELECT request_id, r.emp_id, requested_at, decision, if(is_delete, 'removed', 'unknown') AS status,
       changed_at AS removed_at
FROM {{requests}} r LEFT JOIN {{typed rh_changes}} c ON r.emp_id = c.emp_id AND changed_at <= requested_at
WHERE r.emp_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY changed_at DESC, change_id DESC) = 1
    AND coalesce(is_delete, r.emp_id NOT IN (SELECT emp_id FROM {{employees rh_raw}}))
