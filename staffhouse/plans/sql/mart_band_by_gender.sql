SELECT * FROM {{band_by_gender rh_raw}} ORDER BY ALL
