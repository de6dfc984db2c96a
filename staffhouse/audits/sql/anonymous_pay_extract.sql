WITH pay AS (SELECT emp_id, genero, estado, cidade, year(data_admissao)::INT AS ano, salario FROM {{facts rh_raw}}),
l1 AS (SELECT *, count(DISTINCT emp_id) OVER (PARTITION BY genero, estado, cidade, ano) >= 5 AS ok1 FROM pay),
l2 AS (SELECT *, ok1 OR count(DISTINCT emp_id) OVER (PARTITION BY ok1, genero, estado, ano) >= 5 AS ok2 FROM l1),
l3 AS (SELECT *, ok2 OR count(DISTINCT emp_id) OVER (PARTITION BY ok2, genero, estado) >= 5 AS ok3 FROM l2),
l4 AS (SELECT *, ok3 OR count(DISTINCT emp_id) OVER (PARTITION BY ok3, genero) >= 5 AS ok4 FROM l3)
SELECT CASE WHEN ok1 THEN 1 WHEN ok2 THEN 2 WHEN ok3 THEN 3 WHEN ok4 THEN 4 ELSE 5 END AS nivel,
       if(ok4, genero, NULL) AS genero, if(ok3, estado, NULL) AS estado, if(ok1, cidade, NULL) AS cidade,
       if(ok2, ano, NULL) AS ano_admissao, salario
FROM l4
