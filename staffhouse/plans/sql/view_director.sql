SELECT fato_id, emp_id, nome_completo, genero, idade, email, ssn AS ssn_completo, salario, percentual_ultimo_aumento,
       data_admissao, data_nascimento, cidade, estado, pais
FROM {{flat rh_raw}}
