SELECT m.*, (
    SELECT count(*) FROM {{typed rh_raw}}
    WHERE CASE dimension WHEN 'dim_pais' THEN true WHEN 'dim_genero' THEN gender = code
               WHEN 'dim_faixa_etaria' THEN age_in_yrs BETWEEN lower_bound AND upper_bound
               ELSE salary BETWEEN lower_bound AND upper_bound END
) AS staging_rows
FROM {{members}} m
