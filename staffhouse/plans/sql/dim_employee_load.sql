SELECT * FROM {{employees rh_raw}}
