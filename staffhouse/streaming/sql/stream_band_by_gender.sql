WITH merged AS {{merged_extract}} SELECT * FROM {{band_by_gender merged}}
