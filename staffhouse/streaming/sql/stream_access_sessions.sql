SELECT emp_id, min(requested_at) AS started_at, max(requested_at) AS ended_at, count(*) AS requests,
       count(*) FILTER (decision != 'allowed') AS denied,
       count(*) FILTER (decision = 'allowed' AND object_name = 'security.vw_diretor') AS director_reads
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY emp_id ORDER BY requested_at) AS visit
    FROM (
        SELECT *, requested_at - INTERVAL 30 MINUTE > lag(requested_at) OVER (PARTITION BY emp_id ORDER BY requested_at)
                  AS opens
        FROM {{requests}} WHERE emp_id IS NOT NULL
    )
)
GROUP BY emp_id, visit
