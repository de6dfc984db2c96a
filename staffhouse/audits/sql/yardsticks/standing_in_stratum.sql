-- The share of its stratum that lies below each fact, plus half the share that equals it.
SELECT estado, faixa_salarial, emp_id, salario,
       (rank() OVER (s ORDER BY salario) - 1 + count(*) OVER (s ORDER BY salario)) / 2 / count(*) OVER s AS by_pay,
       (rank() OVER (s ORDER BY emp_id) - 1 + count(*) OVER (s ORDER BY emp_id)) / 2 / count(*) OVER s AS by_id
FROM {{facts rh_raw}}
WINDOW s AS (PARTITION BY estado, faixa_salarial)
