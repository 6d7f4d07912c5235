SELECT ano, trimestre, count(*) AS qtd_compras, sum(valor_brl) AS total_trimestre
FROM {{wide_purchases}} WHERE has_date
GROUP BY ALL ORDER BY ALL
