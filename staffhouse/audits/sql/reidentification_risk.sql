SELECT estado, count(*) AS group_count, sum(size)::BIGINT AS members, count(*) FILTER (size = 1) AS singled_out,
       coalesce(sum(size) FILTER (size < 5), 0)::BIGINT AS in_small_groups, max(size) AS largest_group
FROM (SELECT estado, count(DISTINCT emp_id) AS size FROM {{facts rh_raw}} GROUP BY genero, cidade, estado, data_admissao)
GROUP BY estado
