SELECT view_name, row_count, facts, if(shows_payroll, payroll, NULL) AS payroll FROM {{view_sizes}}
