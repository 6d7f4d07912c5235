SELECT ano, mes, avg(valor_brl) AS ticket_medio FROM {{wide_purchases}} GROUP BY ALL
