SELECT role_name, view_name,
       view_name = 'security.vw_' || role_name OR view_name LIKE 'datamart.%' AND role_name != 'funcionario' AS published,
       if(published, row_count, NULL) AS row_count, if(published, column_count, NULL) AS column_count
FROM (VALUES ('funcionario'), ('rh'), ('diretor')) roles(role_name), {{view_sizes}}
