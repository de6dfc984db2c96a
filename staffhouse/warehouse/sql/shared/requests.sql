SELECT *, CASE
    WHEN coalesce(role_name, '') NOT IN ('funcionario', 'rh', 'diretor') THEN 'unknown_role'
    WHEN object_name = 'security.vw_' || role_name THEN 'allowed'
    WHEN role_name != 'funcionario' AND object_name IN (
        'datamart.vw_fato_rh', 'datamart.vw_salario_por_estado', 'datamart.vw_admissoes_por_ano',
        'datamart.vw_faixa_genero'
    ) THEN 'allowed'
    ELSE 'not_granted' END AS decision
FROM (
    SELECT DISTINCT request_id, requested_at, {{read_id emp_id}} AS emp_id,
           lower({{clean role_name}}) AS role_name, lower({{clean object_name}}) AS object_name
    FROM access_requests
)
