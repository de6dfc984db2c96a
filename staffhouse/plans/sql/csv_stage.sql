SELECT * EXCLUDE (well_formed) FROM {{csv_rows}} WHERE well_formed
