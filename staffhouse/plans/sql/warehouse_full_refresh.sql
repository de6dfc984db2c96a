SELECT * FROM {{layer_counts rh_raw}}
