WITH erased AS (SELECT DISTINCT {{read_id emp_id}} AS emp_id FROM erasure_requests)
SELECT change_id, emp_id, city, state, genero_id, faixa_etaria_id, faixa_salarial_id,
       data_admissao, data_nascimento, salario, peso_kg, idade_anos, tempo_empresa_anos, percentual_ultimo_aumento
FROM {{merged_facts}} ANTI JOIN erased USING (emp_id)
