WITH kept AS (FROM {{wide_purchases}} WHERE has_category AND data_completa IS NOT NULL), grid AS (
    SELECT nome_categoria,
           unnest((SELECT generate_series(min(inicio_mes), max(inicio_mes), INTERVAL 1 MONTH) FROM kept))::DATE
               AS inicio_mes
    FROM (SELECT DISTINCT nome_categoria FROM kept)
), series AS (
    SELECT nome_categoria, inicio_mes, coalesce(sum(valor_brl), 0) AS total_gasto
    FROM grid LEFT JOIN kept USING (nome_categoria, inicio_mes) GROUP BY ALL
)
SELECT *, (total_gasto - lag(total_gasto) OVER months) / nullif(lag(total_gasto) OVER months, 0) AS variacao_mensal,
       (total_gasto - lag(total_gasto, 12) OVER months) / nullif(lag(total_gasto, 12) OVER months, 0) AS variacao_anual,
       sum(total_gasto) OVER (PARTITION BY nome_categoria, year(inicio_mes) ORDER BY inicio_mes) AS acumulado_ano
FROM series WINDOW months AS (PARTITION BY nome_categoria ORDER BY inicio_mes)
