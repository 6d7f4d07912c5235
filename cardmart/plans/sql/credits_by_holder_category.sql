SELECT nome_titular, nome_categoria, count(*) AS qtd_estornos, sum(valor_brl) AS total_estornado
FROM {{wide_fact}} WHERE has_holder AND has_category AND valor_brl < 0
GROUP BY ALL ORDER BY total_estornado, nome_titular, nome_categoria
