SELECT nome_titular, ano, mes, count(*) AS qtd_compras, sum(valor_brl) AS total_mes
FROM {{wide_purchases}} WHERE has_holder AND has_date
GROUP BY ALL ORDER BY ALL
