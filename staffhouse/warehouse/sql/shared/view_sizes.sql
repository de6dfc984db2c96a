SELECT unnest([
    {'view_name': 'datamart.vw_fato_rh', 'row_count': facts, 'column_count': 22, 'shows_payroll': true},
    {'view_name': 'datamart.vw_salario_por_estado', 'row_count': states, 'column_count': 7, 'shows_payroll': true},
    {'view_name': 'datamart.vw_admissoes_por_ano', 'row_count': periods, 'column_count': 4, 'shows_payroll': false},
    {'view_name': 'datamart.vw_faixa_genero', 'row_count': bands, 'column_count': 4, 'shows_payroll': false},
    {'view_name': 'security.vw_funcionario', 'row_count': facts, 'column_count': 6, 'shows_payroll': false},
    {'view_name': 'security.vw_rh', 'row_count': facts, 'column_count': 10, 'shows_payroll': true},
    {'view_name': 'security.vw_diretor', 'row_count': facts, 'column_count': 14, 'shows_payroll': true}
], recursive := true), facts, payroll
FROM (SELECT count(*) AS facts, {{total salario}} AS payroll FROM {{facts rh_raw}}),
     (SELECT count(*) AS states FROM {{salary_by_state rh_raw}}),
     (SELECT count(*) AS periods FROM {{hires_by_quarter rh_raw}}),
     (SELECT count(*) AS bands FROM {{band_by_gender rh_raw}})
