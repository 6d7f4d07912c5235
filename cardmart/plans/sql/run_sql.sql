SELECT nome_titular, ano, count(DISTINCT id_titular) AS qtd_cartoes, count(*) AS qtd_compras,
       sum(valor_brl) AS total_gasto
FROM {{wide_purchases}} WHERE has_holder AND has_date GROUP BY ALL
