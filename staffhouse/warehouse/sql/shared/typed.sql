SELECT * REPLACE (
    {{read_id emp_id}} AS emp_id,
    {{clean name_prefix}} AS name_prefix,
    {{clean first_name}} AS first_name,
    {{clean last_name}} AS last_name,
    CASE WHEN gender IS NULL OR {{clean gender}} = '' THEN 'U' ELSE upper({{clean gender}}) END AS gender,
    lower({{clean email}}) AS email,
    {{read_date date_of_birth}} AS date_of_birth,
    {{read_measure age_in_yrs}} AS age_in_yrs,
    {{read_measure weight_in_kgs}} AS weight_in_kgs,
    {{read_date date_of_joining}} AS date_of_joining,
    {{read_measure age_in_company}} AS age_in_company,
    CASE WHEN abs({{read_number salary}}) < 9999999999.995 THEN {{read_number salary}} END AS salary,
    {{read_measure replace(last_hike_percent, '%', '')}} AS last_hike_percent,
    {{clean ssn}} AS ssn,
    {{clean city}} AS city,
    upper({{clean state}}) AS state,
    {{clean region}} AS region
), staged AS raw
FROM $1 staged
