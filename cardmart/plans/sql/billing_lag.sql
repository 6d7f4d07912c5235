WITH pairs AS (
    SELECT date_trunc('month', data_completa)::DATE AS mes_compra, date_trunc('month', vencimento)::DATE AS mes_fatura,
           date_diff('month', data_completa, vencimento) AS meses_depois,
           count(*) AS qtd_compras, sum(valor_brl) AS total_gasto
    FROM {{billed_lines}} WHERE valor_brl > 0 GROUP BY ALL
)
SELECT *, total_gasto / sum(total_gasto) OVER (PARTITION BY mes_compra) AS fracao FROM pairs
