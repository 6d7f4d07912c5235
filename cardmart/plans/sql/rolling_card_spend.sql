SELECT id_titular, data_completa, sum(valor_brl) AS total_dia,
       sum(count(*)) OVER recent::BIGINT AS qtd_30_dias, sum(sum(valor_brl)) OVER recent AS total_30_dias,
       data_completa - lag(data_completa) OVER (PARTITION BY id_titular ORDER BY data_completa) AS dias_desde_anterior
FROM {{wide_purchases}} WHERE data_completa IS NOT NULL GROUP BY id_titular, data_completa
WINDOW recent AS (PARTITION BY id_titular ORDER BY data_completa RANGE INTERVAL 29 DAYS PRECEDING)
