WITH records AS {{csv_rows}}
SELECT file_name, count(*) FILTER (well_formed) AS staged, count(*) FILTER (NOT well_formed) AS malformed,
       count(*) FILTER (well_formed AND reason IS NULL) AS accepted,
       {{total if(reason IS NULL, salario, 0)}} AS folha_total
FROM (SELECT DISTINCT file_name FROM rh_csv) LEFT JOIN {{judged records}} USING (file_name)
GROUP BY file_name
