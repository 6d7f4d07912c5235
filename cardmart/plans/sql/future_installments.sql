WITH latest AS (FROM {{billed_lines}} QUALIFY vencimento = max(vencimento) OVER (PARTITION BY conta))
SELECT conta, (date_trunc('month', vencimento) + to_months(ahead))::DATE AS mes_fatura,
       count(*) AS qtd_parcelas, sum(valor_brl) AS total_previsto
FROM latest JOIN range(1, 25) AS horizon(ahead) ON num_parcela + ahead <= total_parcelas
WHERE valor_brl > 0 AND num_parcela >= 1 GROUP BY ALL
