SELECT dia_semana, count(*) AS qtd_transacoes, sum(valor_brl) AS total_gasto,
       (sum(half_cents) // count(*) + 1) // 2 * 0.01 AS ticket_medio
FROM {{wide_purchases}} WHERE has_date
GROUP BY ALL ORDER BY total_gasto DESC, dia_semana
