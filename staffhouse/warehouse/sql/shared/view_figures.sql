SELECT view_name, row_count, facts, if(shows_payroll, payroll, NULL) AS payroll
FROM (
    SELECT unnest(views, recursive := true), facts, payroll
    FROM (
        SELECT count(*) AS facts, {{total salario}} AS payroll, [
            {'view_name': 'datamart.vw_fato_rh', 'row_count': count(*), 'shows_payroll': true},
            ('datamart.vw_salario_por_estado', count(DISTINCT (estado, regiao)), true),
            ('datamart.vw_admissoes_por_ano', count(DISTINCT (ano_admissao, trimestre_admissao)), false),
            ('datamart.vw_faixa_genero', count(DISTINCT (faixa_salarial, genero)), false),
            ('security.vw_funcionario', count(*), false),
            ('security.vw_rh', count(*), true),
            ('security.vw_diretor', count(*), true)
        ] AS views
        FROM $1
    )
)
