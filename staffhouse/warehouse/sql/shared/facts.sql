SELECT *, row_number() OVER (
    ORDER BY emp_id, data_admissao, salario, city, state, genero_id, faixa_etaria_id, faixa_salarial_id,
             data_nascimento, peso_kg, idade_anos, tempo_empresa_anos, percentual_ultimo_aumento
) AS fato_id
FROM {{judged $1}}
WHERE reason IS NULL
