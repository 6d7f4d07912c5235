WITH bought AS {{wide_purchases}}, selections AS (
    SELECT *, NULL AS filtro_titular, NULL AS filtro_ano FROM bought
    UNION ALL SELECT *, nome_titular, NULL FROM bought WHERE nome_titular IS NOT NULL
    UNION ALL SELECT *, NULL, ano FROM bought WHERE ano IS NOT NULL
    UNION ALL SELECT *, nome_titular, ano FROM bought WHERE nome_titular IS NOT NULL AND ano IS NOT NULL
)
SELECT filtro_titular, filtro_ano,
       CASE 0 WHEN grouping(nome_categoria) THEN 'categoria' WHEN grouping(mes) THEN 'mes' ELSE 'kpi' END AS visual,
       nome_categoria, ano, mes, sum(valor_brl) AS total_gasto, count(*) AS qtd_compras, avg(valor_brl) AS ticket_medio
FROM selections GROUP BY filtro_titular, filtro_ano, GROUPING SETS ((), (nome_categoria), (ano, mes))
