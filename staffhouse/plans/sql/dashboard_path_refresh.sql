WITH older AS {{flat rh_prev}}, newer AS {{flat rh_raw}},
layouts(view_name, column_names) AS (VALUES
    ('datamart.vw_fato_rh', 'fato_id,cod_funcionario,nome_completo,prefixo,genero,faixa_etaria,faixa_salarial,cidade,'
        || 'estado,regiao,pais,data_admissao,ano_admissao,trimestre_admissao,mes_admissao,data_nascimento,'
        || 'ano_nascimento,salario,peso_kg,idade_anos,tempo_empresa_anos,percentual_ultimo_aumento'),
    ('datamart.vw_salario_por_estado',
        'estado,regiao,qtd_funcionarios,salario_medio,salario_minimo,salario_maximo,folha_total'),
    ('datamart.vw_admissoes_por_ano', 'ano_admissao,trimestre,qtd_admissoes,salario_medio_admissao'),
    ('datamart.vw_faixa_genero', 'faixa_salarial,genero,qtd_funcionarios,salario_medio'),
    ('security.vw_funcionario', 'fato_id,nome_completo,genero,cidade,estado,data_admissao'),
    ('security.vw_rh', 'fato_id,nome_completo,genero,idade,email,salario,percentual_ultimo_aumento,cidade,estado,'
        || 'ssn_mascarado'),
    ('security.vw_diretor', 'fato_id,emp_id,nome_completo,genero,idade,email,ssn_completo,salario,'
        || 'percentual_ultimo_aumento,data_admissao,data_nascimento,cidade,estado,pais')
)
SELECT moment, role_name, view_name, role_name || '/' || replace(view_name, '.', '/') AS path, column_names,
       row_count, facts, payroll
FROM (SELECT 'first' AS moment, * FROM {{granted_figures older}}
      UNION ALL SELECT 'refreshed', * FROM {{granted_figures newer}})
JOIN layouts USING (view_name)
