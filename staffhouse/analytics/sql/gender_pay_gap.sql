SELECT estado, faixa_etaria, count(f) AS qtd_f, count(m) AS qtd_m, avg(f) AS media_f, avg(m) AS media_m,
       median(f) AS mediana_f, median(m) AS mediana_m,
       media_f / nullif(media_m, 0) AS razao_media, mediana_f / nullif(mediana_m, 0) AS razao_mediana
FROM (SELECT *, if(gender = 'F', salario::DOUBLE, NULL) AS f, if(gender = 'M', salario::DOUBLE, NULL) AS m
      FROM {{facts rh_raw}} WHERE gender != 'U')
GROUP BY estado, faixa_etaria
