SELECT nome_estabelecimento, count(*) AS qtd_visitas, sum(valor_brl) AS total_gasto,
       (sum(half_cents) // count(*) + 1) // 2 * 0.01 AS ticket_medio
FROM {{wide_purchases}} WHERE has_merchant
GROUP BY ALL ORDER BY total_gasto DESC, nome_estabelecimento LIMIT 10
