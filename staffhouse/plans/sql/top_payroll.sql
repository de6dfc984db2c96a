SELECT (row_number() OVER (ORDER BY folha_total DESC, estado, regiao NULLS LAST))::INT AS posicao, *
FROM {{salary_by_state rh_raw}}
ORDER BY posicao
LIMIT 10
