WITH records AS {{csv_rows}},
judged AS {{judged records}},
counts AS (
    SELECT file_name, count(*) AS records, count(*) FILTER (NOT well_formed) AS malformed,
           count(*) FILTER (
               raw.emp_id IS NOT NULL AND emp_id IS NULL
               OR raw.date_of_birth IS NOT NULL AND date_of_birth IS NULL
               OR raw.date_of_joining IS NOT NULL AND date_of_joining IS NULL
               OR raw.age_in_yrs IS NOT NULL AND age_in_yrs IS NULL
               OR raw.salary IS NOT NULL AND salary IS NULL
               OR raw.weight_in_kgs != '' AND weight_in_kgs IS NULL
               OR raw.age_in_company != '' AND age_in_company IS NULL
               OR replace(raw.last_hike_percent, '%', '') != '' AND last_hike_percent IS NULL
           ) AS bad_values,
           count(*) FILTER (reason IS NULL) AS accepted
    FROM judged GROUP BY ALL
),
conflicts AS (
    SELECT file_name, count(*) AS region_conflicts
    FROM (SELECT file_name FROM judged WHERE city != '' AND state != ''
          GROUP BY file_name, city, state HAVING count(DISTINCT [region]) > 1)
    GROUP BY ALL
),
files AS (
    SELECT file_name, coalesce(records, 0) AS records, coalesce(malformed, 0) AS malformed,
           coalesce(bad_values, 0) AS bad_values, coalesce(region_conflicts, 0) AS region_conflicts, accepted
    FROM (SELECT DISTINCT file_name FROM rh_csv)
    LEFT JOIN counts USING (file_name) LEFT JOIN conflicts USING (file_name)
)
SELECT * EXCLUDE (accepted), malformed = 0 AND bad_values = 0 AND region_conflicts = 0 AS loaded,
       if(loaded, coalesce(accepted, 0), 0) AS facts
FROM files
