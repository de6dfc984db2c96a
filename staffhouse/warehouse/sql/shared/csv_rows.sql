WITH split AS (
    SELECT file_name, record_no,
           regexp_full_match(record_text || ',', '(("([^"]|"")*"|[^",\r\n]*),){37}') AS well_formed,
           [CASE WHEN field = '' THEN NULL WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^",\r\n]*),', 1)] AS fields
    FROM rh_csv
    WHERE record_no != 1
)
SELECT NULL::VARCHAR AS file_name, NULL::BIGINT AS record_no, NULL::BOOLEAN AS well_formed, * FROM rh_raw WHERE false
UNION ALL
SELECT file_name, record_no, well_formed,
       f[1], f[2], f[3], f[4], f[5], f[6], f[7], f[8], f[9], f[10], f[11], f[12], f[13], f[14], f[15], f[16], f[17],
       f[18], f[19], f[20], f[21], f[22], f[23], f[24], f[25], f[26], f[27], f[28], f[29], f[30], f[31], f[32],
       f[33], f[34], f[35], f[36], f[37]
FROM (SELECT *, CASE WHEN well_formed THEN fields END AS f FROM split)
