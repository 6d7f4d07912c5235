SELECT nome_categoria, sum(valor_brl) AS total_gasto FROM {{wide_purchases}} GROUP BY ALL
