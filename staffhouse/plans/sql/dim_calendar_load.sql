SELECT row_number() OVER (ORDER BY day) AS tempo_id, day AS data_completa, year(day)::INT AS ano,
       if(quarter(day) < 3, 1, 2) AS semestre, quarter(day)::INT AS trimestre, month(day)::INT AS mes,
       monthname(day) AS nome_mes, dayofmonth(day)::INT AS dia, isodow(day)::INT AS dia_semana_num,
       dayname(day) AS nome_dia_semana, dayname(day) IN ('Saturday', 'Sunday') AS eh_fim_semana
FROM {{days rh_raw}}
