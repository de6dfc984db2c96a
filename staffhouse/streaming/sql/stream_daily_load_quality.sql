WITH changes AS (SELECT DISTINCT * FROM rh_changes)
SELECT changed_at::DATE AS change_day,
       CASE WHEN is_delete THEN 'delete' WHEN reason IS NULL THEN 'accepted' ELSE reason END AS outcome,
       count(*) AS changes, count(*) FILTER (epoch_us(received_at) - epoch_us(changed_at) > 86400e6) AS late_changes,
       max(received_at) AS last_received_at
FROM {{judged changes}}
GROUP BY ALL
