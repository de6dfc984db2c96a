CASE WHEN abs({{read_number $1}}) < 999.995 THEN {{read_number $1}} END
