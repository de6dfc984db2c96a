SELECT finding, emp_id, data_nascimento, data_admissao, idade_anos, tempo_empresa_anos
FROM {{facts rh_raw}}, LATERAL (VALUES
    ('hired_before_birth', data_admissao < data_nascimento),
    ('hired_after_extract', data_admissao > DATE '2024-06-30'),
    ('age_mismatch', (DATE '2024-06-30' - data_nascimento) * 4
                     NOT BETWEEN (idade_anos - 1) * 1461 AND (idade_anos + 1) * 1461),
    ('tenure_mismatch', (DATE '2024-06-30' - data_admissao) * 4
                        NOT BETWEEN (tempo_empresa_anos - 1) * 1461 AND (tempo_empresa_anos + 1) * 1461)
) checks(finding, applies)
WHERE applies
