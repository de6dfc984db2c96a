SELECT f.* EXCLUDE (email, ssn), f.emp_id AS cod_funcionario, e.first_name || ' ' || e.last_name AS nome_completo,
       e.name_prefix AS prefixo, e.email, e.ssn, l.region AS regiao, 'USA' AS pais, idade_anos AS idade,
       year(data_admissao)::INT AS ano_admissao, quarter(data_admissao)::INT AS trimestre_admissao,
       monthname(data_admissao) AS mes_admissao, year(data_nascimento)::INT AS ano_nascimento
FROM {{facts $1}} f
JOIN {{employees $1}} e USING (emp_id)
JOIN {{locations $1}} l USING (city, state)
