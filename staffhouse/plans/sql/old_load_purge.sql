SELECT 'first' AS moment, * FROM {{stock rh_prev}}
UNION ALL
SELECT 'purged', * FROM {{stock rh_raw}}
