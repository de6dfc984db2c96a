WITH merged AS {{merged_extract}}
SELECT fato_id, emp_id, e.first_name || ' ' || e.last_name AS nome_completo, genero, idade_anos AS idade, e.email,
       e.ssn AS ssn_completo, salario, percentual_ultimo_aumento, data_admissao, data_nascimento, cidade, estado,
       'USA' AS pais, e.ssn[1:3] || '***' AS ssn_mascarado
FROM {{merged_facts}} JOIN {{employees merged}} e USING (emp_id)
