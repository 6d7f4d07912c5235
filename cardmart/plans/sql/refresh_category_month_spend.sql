WITH sides AS (
    SELECT ano, mes, nome_categoria, valor_brl, true AS stored FROM {{wide_purchases}} WHERE has_date AND has_category
    UNION ALL
    SELECT ano, mes, nome_categoria, valor_brl, false FROM {{clean_statements}} WHERE valor_brl > 0
)
SELECT ano, mes, nome_categoria, count(*) AS qtd_compras, sum(valor_brl) AS total_gasto,
       sum(valor_brl) FILTER (stored) AS total_anterior,
       if(min(stored) != max(stored), 'atualizada', if(min(stored), 'mantida', 'inserida')) AS acao
FROM sides GROUP BY ALL
