SELECT row_number() OVER (ORDER BY city, state) AS localizacao_id, city, min(region) AS region, state,
       count(*) AS staging_rows
FROM {{typed $1}}
WHERE city != '' AND state != ''
GROUP BY city, state
