SELECT * FROM (VALUES ('funcionario'), ('rh'), ('diretor')) roles(role_name), {{view_figures $1}}
WHERE view_name = 'security.vw_' || role_name OR view_name LIKE 'datamart.%' AND role_name != 'funcionario'
