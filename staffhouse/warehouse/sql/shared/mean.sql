CAST(sign(sum($1)) * ((2 * abs(sum($1) * 100)::HUGEINT + count($1)) // nullif(2 * count($1), 0))::BIGINT * 0.01
     AS DECIMAL(12, 2))
