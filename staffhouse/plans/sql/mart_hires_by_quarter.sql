SELECT * FROM {{hires_by_quarter rh_raw}} ORDER BY ALL
