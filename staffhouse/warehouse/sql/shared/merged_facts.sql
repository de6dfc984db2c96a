-- Keys are handed out to the extract's facts, then to those of the feed's first half, then to those of its second.
WITH first_half AS (
    SELECT * FROM rh_changes
    QUALIFY 2 * epoch_us(received_at) <= min(epoch_us(received_at)) OVER () + max(epoch_us(received_at)) OVER ()
),
latest AS {{latest_changes rh_changes}},
early AS {{latest_changes first_half}},
late AS (SELECT * FROM latest ANTI JOIN early USING (change_id)),
every_fact AS (
    SELECT *, row_number() OVER (ORDER BY batch, fato_id) AS handed_out
    FROM (SELECT 0 AS batch, * EXCLUDE (raw) FROM {{facts rh_raw}}
          UNION ALL BY NAME SELECT 1 AS batch, * EXCLUDE (raw) FROM {{facts early}} WHERE NOT is_delete
          UNION ALL BY NAME SELECT 2 AS batch, * EXCLUDE (raw) FROM {{facts late}} WHERE NOT is_delete)
)
SELECT * REPLACE (handed_out AS fato_id)
FROM every_fact LEFT JOIN (SELECT emp_id, change_id AS last_change FROM {{typed latest}}) USING (emp_id)
WHERE change_id IS NOT DISTINCT FROM last_change
