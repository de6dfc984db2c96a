SELECT role_name, object_name, decision, count(request_id) AS requests, count(DISTINCT emp_id) AS logins,
       max(requested_at) AS last_requested_at
FROM {{requests}} FULL JOIN (
    SELECT role_name, view_name AS object_name, 'allowed' AS decision
    FROM (VALUES ('funcionario'), ('rh'), ('diretor')) roles(role_name), {{view_sizes}}
    WHERE view_name = 'security.vw_' || role_name OR view_name LIKE 'datamart.%' AND role_name != 'funcionario'
) USING (role_name, object_name, decision)
GROUP BY ALL
