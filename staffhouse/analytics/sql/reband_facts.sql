SELECT band_id, r.scheme_name, r.faixa, count(fato_id) AS qtd_funcionarios, {{total salario}} AS folha_total
FROM band_rules r LEFT JOIN {{band_matches}} USING (band_id)
GROUP BY ALL
