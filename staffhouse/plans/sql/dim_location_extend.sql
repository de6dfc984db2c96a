WITH upserts AS (SELECT * FROM rh_changes WHERE NOT is_delete),
states AS (
    SELECT *, row_number() OVER (ORDER BY new_state, state) AS estado_id
    FROM (SELECT state, false AS new_state FROM {{states rh_raw}}
          UNION ALL
          SELECT state, true FROM {{states upserts}} ANTI JOIN {{states rh_raw}} USING (state))
),
cities AS (
    SELECT city, state, region, false AS is_new FROM {{locations rh_raw}}
    UNION ALL
    SELECT city, state, region, true FROM {{locations upserts}} ANTI JOIN {{locations rh_raw}} USING (city, state)
)
SELECT row_number() OVER (ORDER BY is_new, city, state) AS localizacao_id, city, region, estado_id, state,
       is_new, new_state
FROM cities JOIN states USING (state)
