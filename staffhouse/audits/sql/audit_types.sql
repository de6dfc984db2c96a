SELECT column_name, count(text) AS checked,
       count(*) FILTER (text IS NOT NULL AND unread AND NOT (may_be_empty AND text = '')) AS violations
FROM (VALUES ('emp_id', 1, false), ('date_of_birth', 2, false), ('date_of_joining', 3, false), ('age_in_yrs', 4, false),
             ('weight_in_kgs', 5, true), ('age_in_company', 6, true), ('salary', 7, false),
             ('last_hike_percent', 8, true)) converted(column_name, n, may_be_empty)
LEFT JOIN (
    SELECT unnest(generate_series(1, 8)) AS n,
           unnest([raw.emp_id, raw.date_of_birth, raw.date_of_joining, raw.age_in_yrs, raw.weight_in_kgs,
                   raw.age_in_company, raw.salary, replace(raw.last_hike_percent, '%', '')]) AS text,
           unnest([emp_id IS NULL, date_of_birth IS NULL, date_of_joining IS NULL, age_in_yrs IS NULL,
                   weight_in_kgs IS NULL, age_in_company IS NULL, salary IS NULL, last_hike_percent IS NULL]) AS unread
    FROM {{typed rh_raw}}
) USING (n)
GROUP BY ALL
