SELECT dimension, member_id::BIGINT AS member_id, label, code,
       low::DECIMAL(12, 2) AS lower_bound, high::DECIMAL(12, 2) AS upper_bound
FROM (VALUES
    ('dim_pais', 1, 'USA', NULL, NULL, NULL),
    ('dim_genero', 1, 'Masculino', 'M', NULL, NULL),
    ('dim_genero', 2, 'Feminino', 'F', NULL, NULL),
    ('dim_genero', 3, 'Não informado', 'U', NULL, NULL),
    ('dim_faixa_etaria', 1, 'Até 25 anos', NULL, 0, 25),
    ('dim_faixa_etaria', 2, '26 a 35 anos', NULL, 26, 35),
    ('dim_faixa_etaria', 3, '36 a 45 anos', NULL, 36, 45),
    ('dim_faixa_etaria', 4, '46 a 55 anos', NULL, 46, 55),
    ('dim_faixa_etaria', 5, '56 a 65 anos', NULL, 56, 65),
    ('dim_faixa_etaria', 6, 'Acima de 65', NULL, 66, 200),
    ('dim_faixa_salarial', 1, 'Até 40k', NULL, 0, 40000),
    ('dim_faixa_salarial', 2, '40k a 70k', NULL, 40001, 70000),
    ('dim_faixa_salarial', 3, '70k a 100k', NULL, 70001, 100000),
    ('dim_faixa_salarial', 4, '100k a 150k', NULL, 100001, 150000),
    ('dim_faixa_salarial', 5, 'Acima de 150k', NULL, 150001, 9999999)
) fixed_members(dimension, member_id, label, code, low, high)
WHERE dimension LIKE '%$1'
