SELECT estado, list(salario::DOUBLE ORDER BY salario) AS salaries FROM {{facts rh_raw}} GROUP BY ROLLUP (estado)
