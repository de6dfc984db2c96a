SELECT emp_id, time_bucket(INTERVAL 5 MINUTE, requested_at) - to_minutes(earlier) AS window_start,
       count(*) FILTER (decision != 'allowed') AS denied, count(*) AS requests
FROM {{requests}}, (VALUES (0), (5)) periods(earlier)
WHERE emp_id IS NOT NULL
GROUP BY ALL
HAVING denied >= 3
