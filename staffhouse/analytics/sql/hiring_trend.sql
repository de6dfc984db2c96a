WITH hires AS (SELECT estado, date_trunc('month', data_admissao)::DATE AS hired FROM {{facts rh_raw}}),
months AS (
    SELECT estado, min(hired) AS opened, unnest(generate_series(min(hired), max(hired), INTERVAL 1 MONTH))::DATE AS mes
    FROM hires GROUP BY estado
)
SELECT estado, mes, count(*) FILTER (hired = mes) AS qtd_admissoes, count(*) FILTER (hired <= mes) AS acumulado,
       count(*) FILTER (hired BETWEEN mes - INTERVAL 11 MONTH AND mes) AS ultimos_12_meses,
       if(mes - INTERVAL 1 YEAR < opened, NULL, count(*) FILTER (hired = mes - INTERVAL 1 YEAR)) AS ano_anterior
FROM months JOIN hires USING (estado)
GROUP BY estado, mes, opened
