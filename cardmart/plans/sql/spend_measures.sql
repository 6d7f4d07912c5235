SELECT nome_titular, nome_categoria, sum(valor_brl) FILTER (valor_brl > 0) AS total_gasto,
       nullif(count(*) FILTER (valor_brl > 0), 0) AS qtd_compras,
       avg(valor_brl) FILTER (valor_brl > 0) AS ticket_medio,
       sum(valor_brl) FILTER (valor_brl < 0) AS total_estornos
FROM {{wide_fact}} WHERE ano = 2023 AND trimestre IN (3, 4)
GROUP BY ALL HAVING coalesce(total_gasto, total_estornos) IS NOT NULL
