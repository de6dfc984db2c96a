SELECT * EXCLUDE (changed_at, received_at, is_delete) FROM {{latest_changes rh_changes}} WHERE NOT is_delete
UNION ALL
SELECT NULL, r.* FROM rh_raw r ANTI JOIN rh_changes c ON {{read_id r.emp_id}} = {{read_id c.emp_id}}
