WITH standing AS {{employees rh_prev}}, incoming AS {{employees rh_raw}}
SELECT funcionario_id, funcionario_id AS previous_id, * EXCLUDE (funcionario_id), 'absent' AS action
FROM standing ANTI JOIN incoming USING (emp_id)
UNION ALL
SELECT (SELECT count(*) FROM standing) + row_number() OVER (ORDER BY emp_id), NULL, * EXCLUDE (funcionario_id),
       'inserted'
FROM incoming ANTI JOIN standing USING (emp_id)
UNION ALL
SELECT s.funcionario_id, s.funcionario_id, i.* EXCLUDE (funcionario_id),
       if((s.name_prefix, s.first_name, s.last_name, s.email, s.ssn, s.last_hike_percent) IS DISTINCT FROM
          (i.name_prefix, i.first_name, i.last_name, i.email, i.ssn, i.last_hike_percent), 'updated', 'unchanged')
FROM incoming i JOIN standing s ON s.emp_id = i.emp_id
