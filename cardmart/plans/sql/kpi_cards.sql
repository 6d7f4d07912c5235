SELECT sum(valor_brl) AS total_gasto, nullif(count(*), 0) AS qtd_compras, avg(valor_brl) AS ticket_medio
FROM {{wide_purchases}}
