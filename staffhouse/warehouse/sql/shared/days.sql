SELECT DISTINCT day
FROM (SELECT unnest([date_of_joining, date_of_birth]) AS day FROM {{typed $1}})
WHERE day IS NOT NULL
