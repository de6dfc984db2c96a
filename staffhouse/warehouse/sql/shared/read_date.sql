CASE WHEN regexp_full_match({{clean $1}}, '[0-9][0-9]?/[0-9][0-9]?/[0-9]{4}') AND NOT ends_with({{clean $1}}, '0000')
     THEN try_strptime({{clean $1}}, '%m/%d/%Y')::DATE END
