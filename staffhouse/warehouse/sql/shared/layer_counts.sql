UNPIVOT (
    SELECT (SELECT count(*) FROM $1) AS staging,
           (SELECT count(*) FROM {{facts $1}}) AS fato,
           (SELECT count(*) FROM {{employees $1}}) AS dim_funcionario,
           (SELECT count(*) FROM {{locations $1}}) AS dim_localizacao,
           (SELECT count(*) FROM {{states $1}}) AS dim_estado,
           (SELECT count(*) FROM {{days $1}}) AS dim_tempo,
           1 AS dim_pais, 3 AS dim_genero, 6 AS dim_faixa_etaria, 5 AS dim_faixa_salarial
) ON * INTO NAME camada VALUE count
