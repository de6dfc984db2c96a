SELECT column_name, unnest(profile)
FROM (
    UNPIVOT (
        SELECT {
            'nulls': count(*) - count(COLUMNS(*)),
            'blanks': count(if(regexp_full_match(COLUMNS(*), ' *'), 1, NULL)),
            'padded': count(if(regexp_matches(COLUMNS(*), '^ | $') AND regexp_matches(COLUMNS(*), '[^ ]'), 1, NULL)),
            'distinct_values': count(DISTINCT COLUMNS(*)),
            'max_length': max(length(COLUMNS(*)))::INT
        }
        FROM rh_raw
    ) ON * INTO NAME column_name VALUE profile
)
