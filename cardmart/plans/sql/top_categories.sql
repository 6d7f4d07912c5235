WITH bought AS {{wide_purchases}}
SELECT nome_categoria, count(*) AS qtd_compras, sum(valor_brl) AS total_gasto,
       (sum(half_cents) // count(*) + 1) // 2 * 0.01 AS ticket_medio,
       (20000 * sum(half_cents) // (SELECT sum(half_cents) FROM bought) + 1) // 2 * 0.01 AS pct_total
FROM bought WHERE has_category
GROUP BY nome_categoria ORDER BY total_gasto DESC, nome_categoria LIMIT 10
