WITH earlier AS (SELECT DISTINCT emp_id, state FROM {{typed rh_prev}} WHERE emp_id IS NOT NULL AND state != ''),
later AS (SELECT DISTINCT emp_id, state FROM {{typed rh_raw}} WHERE emp_id IS NOT NULL AND state != '')
SELECT state AS estado, count(e.emp_id) AS opening,
       count(*) FILTER (e.emp_id IS NULL AND l.emp_id NOT IN (SELECT emp_id FROM earlier)) AS hired,
       count(*) FILTER (e.emp_id IS NULL AND l.emp_id IN (SELECT emp_id FROM earlier)) AS moved_in,
       count(*) FILTER (l.emp_id IS NULL AND e.emp_id IN (SELECT emp_id FROM later)) AS moved_out,
       count(*) FILTER (l.emp_id IS NULL AND e.emp_id NOT IN (SELECT emp_id FROM later)) AS departed,
       count(l.emp_id) AS closing
FROM earlier e FULL JOIN later l USING (emp_id, state)
GROUP BY state
