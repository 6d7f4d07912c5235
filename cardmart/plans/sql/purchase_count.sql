SELECT nome_estabelecimento, count(*) AS qtd_compras FROM {{wide_purchases}} GROUP BY ALL
