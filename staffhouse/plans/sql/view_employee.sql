SELECT fato_id, nome_completo, genero, cidade, estado, data_admissao FROM {{flat rh_raw}}
