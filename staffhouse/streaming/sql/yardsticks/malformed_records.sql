SELECT file_name, record_no, record_text FROM rh_csv JOIN {{csv_rows}} USING (file_name, record_no)
WHERE NOT well_formed
