SELECT ano, mes, nome_categoria, sum(valor_brl) AS total_gasto
FROM {{wide_purchases}} WHERE has_date AND has_category
GROUP BY ALL ORDER BY ano, mes, total_gasto DESC, nome_categoria
