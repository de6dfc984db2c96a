SELECT fato_id, emp_id, data_admissao, salario FROM {{facts rh_raw}}
