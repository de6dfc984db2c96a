SELECT estado, year(data_admissao) AS hired, count(*) AS facts, count(DISTINCT emp_id) AS employees
FROM {{facts rh_raw}}
GROUP BY CUBE (estado, hired)
