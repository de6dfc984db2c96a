SELECT unnest(['before', 'stopped']) AS moment, * FROM {{layer_counts rh_prev}}
UNION ALL
SELECT 'restarted', * FROM {{layer_counts rh_raw}}
