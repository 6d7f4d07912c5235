SELECT nome_titular, count(*) AS qtd_transacoes, sum(valor_brl) AS total_gasto,
       (sum(half_cents) // count(*) + 1) // 2 * 0.01 AS valor_medio_transacao,
       max(valor_brl) AS maior_compra, min(valor_brl) AS menor_compra
FROM {{wide_purchases}} WHERE has_holder
GROUP BY ALL ORDER BY total_gasto DESC, nome_titular
