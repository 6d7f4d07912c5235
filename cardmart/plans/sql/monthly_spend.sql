SELECT ano, mes, count(*) AS qtd_compras, sum(valor_brl) AS total_mes,
       (sum(half_cents) // count(*) + 1) // 2 * 0.01 AS ticket_medio_mes
FROM {{wide_purchases}} WHERE has_date
GROUP BY ALL ORDER BY ALL
