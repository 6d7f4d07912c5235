SELECT nome_titular, final_cartao, count(*) AS qtd_compras, sum(valor_brl) AS total_gasto,
       (sum(half_cents) // count(*) + 1) // 2 * 0.01 AS ticket_medio
FROM {{wide_purchases}} WHERE has_holder
GROUP BY ALL ORDER BY total_gasto DESC, nome_titular, final_cartao
