SELECT fato_id, cod_funcionario, nome_completo, prefixo, genero, faixa_etaria, faixa_salarial, cidade, estado, regiao,
       pais, data_admissao, ano_admissao, trimestre_admissao, mes_admissao, data_nascimento, ano_nascimento,
       salario, peso_kg, idade_anos, tempo_empresa_anos, percentual_ultimo_aumento
FROM {{flat rh_raw}}
