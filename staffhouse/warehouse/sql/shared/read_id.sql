CASE WHEN regexp_full_match({{clean $1}}, '[+-]?[0-9]+') THEN try_cast({{clean $1}} AS BIGINT) END
