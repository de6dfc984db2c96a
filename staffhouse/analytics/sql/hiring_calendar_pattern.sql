SELECT mes, dia_semana_num, if(mes < 7, 1, 2) AS semestre,
       ['Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho', 'Julho', 'Agosto', 'Setembro', 'Outubro',
        'Novembro', 'Dezembro'][mes] AS nome_mes,
       ['Segunda-feira', 'Terça-feira', 'Quarta-feira', 'Quinta-feira', 'Sexta-feira', 'Sábado',
        'Domingo'][dia_semana_num] AS nome_dia_semana,
       dia_semana_num > 5 AS eh_fim_semana, count(*) AS qtd_admissoes,
       count(*) / sum(count(*)) OVER (PARTITION BY mes) AS parcela_do_mes
FROM (SELECT month(data_admissao)::INT AS mes, isodow(data_admissao)::INT AS dia_semana_num FROM {{facts rh_raw}})
GROUP BY mes, dia_semana_num
