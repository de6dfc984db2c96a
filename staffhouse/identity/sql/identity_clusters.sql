WITH RECURSIVE holdings AS (
    SELECT DISTINCT emp_id, unnest(['ssn', 'email']) AS kind, unnest([replace(ssn, '-', ''), email]) AS token
    FROM {{typed rh_raw}} WHERE emp_id IS NOT NULL
),
telling AS (SELECT * FROM holdings WHERE token != '' QUALIFY count(*) OVER (PARTITION BY kind, token) <= 10),
links AS (SELECT DISTINCT a.emp_id AS reached, b.emp_id AS next_id FROM telling a JOIN telling b USING (kind, token)),
reach AS (
    SELECT emp_id, emp_id AS reached FROM holdings
    UNION
    SELECT emp_id, next_id FROM reach JOIN links USING (reached)
)
SELECT emp_id, min(reached) AS person_id, count(*) AS id_count FROM reach GROUP BY emp_id
