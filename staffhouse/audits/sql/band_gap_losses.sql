SELECT measure_name, after_band::INT AS after_band, count(*) AS lost_rows, {{total salario}} AS lost_payroll
FROM (
    SELECT 'age_in_yrs' AS measure_name, salario,
           (SELECT coalesce(max(member_id), 0) FROM {{members faixa_etaria}} WHERE upper_bound < age_in_yrs) AS after_band
    FROM {{judged rh_raw}} WHERE faixa_etaria IS NULL AND age_in_yrs IS NOT NULL
    UNION ALL
    SELECT 'salary', salario,
           (SELECT coalesce(max(member_id), 0) FROM {{members faixa_salarial}} WHERE upper_bound < salary)
    FROM {{judged rh_raw}} WHERE faixa_salarial IS NULL AND salary IS NOT NULL
)
GROUP BY ALL
