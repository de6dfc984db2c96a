abs(length(a.$1) - length(b.$1)) <= 1 AND list_bool_or([
    left(a.$1, i - 1) = left(b.$1, i - 1)
    AND (substr(a.$1, i + 1) IN (substr(b.$1, i + 1), substr(b.$1, i)) OR substr(a.$1, i) = substr(b.$1, i + 1))
    FOR i IN generate_series(1, length(a.$1) + 1)
])
