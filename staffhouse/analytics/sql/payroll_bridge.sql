WITH earlier AS (SELECT emp_id, estado, sum(salario) AS old_pay FROM {{facts rh_prev}} GROUP BY ALL),
later AS (SELECT emp_id, estado, sum(salario) AS new_pay FROM {{facts rh_raw}} GROUP BY ALL),
pairs AS (
    SELECT *, emp_id IN (SELECT emp_id FROM earlier INTERSECT SELECT emp_id FROM later) AS stayed
    FROM earlier FULL JOIN later USING (emp_id, estado)
)
SELECT estado, {{total old_pay}} AS opening,
       {{total if(NOT stayed, new_pay, 0)}} AS hired,
       {{total if(stayed AND old_pay IS NULL, new_pay, 0)}} AS moved_in,
       {{total if(stayed AND new_pay IS NULL, old_pay, 0)}} AS moved_out,
       {{total if(NOT stayed, old_pay, 0)}} AS departed,
       {{total new_pay - old_pay}} AS pay_changes,
       {{total new_pay}} AS closing
FROM pairs
GROUP BY estado
