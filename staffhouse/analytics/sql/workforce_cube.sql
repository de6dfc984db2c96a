SELECT genero, faixa_etaria, faixa_salarial, count(*) AS qtd_funcionarios, count(DISTINCT emp_id) AS qtd_distintos,
       {{total salario}} AS folha_total, {{mean salario}} AS salario_medio
FROM {{facts rh_raw}}
GROUP BY CUBE (genero, faixa_etaria, faixa_salarial)
HAVING count(*) > 0
