SELECT * FROM {{merged_extract}}
