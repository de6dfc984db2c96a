SELECT *, 1::BIGINT AS pais_id FROM {{states rh_raw}}
