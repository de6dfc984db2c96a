WITH cities AS {{locations rh_raw}}
SELECT state, a.city, a.staging_rows, b.city AS suggested_city, b.staging_rows AS suggested_rows,
       (a.name != b.name)::INT AS distance
FROM (SELECT *, lower(city) AS name FROM cities) a JOIN (SELECT *, lower(city) AS name FROM cities) b USING (state)
WHERE b.staging_rows > a.staging_rows AND {{within_one_edit name}}
QUALIFY row_number() OVER (PARTITION BY state, a.city ORDER BY b.staging_rows DESC, b.city) = 1
