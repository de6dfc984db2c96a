SELECT column_name, count(*) FILTER (hired IS NOT NULL AND coalesce({{clean given}}, '') = '') AS missing,
       count(*) FILTER (upper(ltrim({{clean given}}, '0')) = upper(expected)) AS agreeing,
       count(hired) - missing - agreeing AS disagreeing
FROM (SELECT unnest(generate_series(1, 9)) AS n,
             unnest(['quarter_of_joining', 'half_of_joining', 'year_of_joining', 'month_of_joining',
                     'month_name_of_joining', 'short_month', 'day_of_joining', 'dow_of_joining',
                     'short_dow']) AS column_name)
LEFT JOIN (
    SELECT date_of_joining AS hired, unnest(generate_series(1, 9)) AS n,
           unnest([quarter_of_joining, half_of_joining, year_of_joining, month_of_joining, month_name_of_joining,
                   short_month, day_of_joining, dow_of_joining, short_dow]) AS given,
           unnest(['Q' || quarter(hired), if(month(hired) < 7, 'H1', 'H2'), year(hired)::VARCHAR, month(hired)::VARCHAR,
                   monthname(hired), strftime(hired, '%b'), day(hired)::VARCHAR, dayname(hired),
                   strftime(hired, '%a')]) AS expected
    FROM {{typed rh_raw}} WHERE date_of_joining IS NOT NULL
) USING (n)
GROUP BY column_name
