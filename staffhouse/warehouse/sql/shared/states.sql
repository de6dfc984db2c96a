SELECT row_number() OVER (ORDER BY state) AS estado_id, state FROM {{typed $1}} WHERE state != '' GROUP BY state
