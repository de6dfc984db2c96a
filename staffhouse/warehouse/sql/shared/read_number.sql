CASE WHEN regexp_full_match({{clean $1}}, '[+-]?[0-9]*([.][0-9]{0,18})?') AND regexp_matches($1, '[0-9]')
     THEN try_cast({{clean $1}} AS DECIMAL(38, 18)) END
