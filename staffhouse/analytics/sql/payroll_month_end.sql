WITH months AS (
    SELECT last_day(unnest(generate_series(date_trunc('month', min(changed_at)), max(changed_at), INTERVAL 1 MONTH)))
           AS month_end
    FROM rh_changes
),
latest AS (
    SELECT * FROM months JOIN {{judged rh_changes}} ON changed_at::DATE <= month_end
    WHERE emp_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY month_end, emp_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT month_end, estado, count(*) AS qtd_funcionarios, {{total salario}} AS folha_total
FROM (
    SELECT month_end, estado, salario FROM latest WHERE NOT is_delete AND reason IS NULL
    UNION ALL
    SELECT month_end, estado, salario
    FROM (SELECT * FROM months, {{facts rh_raw}}) ANTI JOIN latest USING (month_end, emp_id)
)
GROUP BY ALL
