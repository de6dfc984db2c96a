SELECT r.*, fato_id, salario
FROM (
    SELECT fato_id, salario, unnest(['salario', 'idade_anos', 'tempo_empresa_anos']) AS measure_name,
           unnest([salario, idade_anos, tempo_empresa_anos]) AS value
    FROM {{facts rh_raw}}
) JOIN band_rules r USING (measure_name)
WHERE value BETWEEN coalesce(valor_min, value) AND coalesce(valor_max, value)
