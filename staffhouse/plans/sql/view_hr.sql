SELECT fato_id, nome_completo, genero, idade, email, salario, percentual_ultimo_aumento, cidade, estado,
       ssn[:3] || '***' AS ssn_mascarado
FROM {{flat rh_raw}}
