SELECT scheme_name, measure_name, (SELECT count(*) FROM {{facts rh_raw}}) - count(bands) AS unmatched,
       count(*) FILTER (bands = 1) AS matched_once, count(*) FILTER (bands > 1) AS matched_many,
       coalesce(sum(bands), 0)::BIGINT AS loaded_rows
FROM (SELECT DISTINCT scheme_name, measure_name FROM band_rules)
LEFT JOIN (SELECT scheme_name, measure_name, fato_id, count(*) AS bands FROM {{band_matches}} GROUP BY ALL)
USING (scheme_name, measure_name)
GROUP BY scheme_name, measure_name
