SELECT arquivo_origem, conta, vencimento, count(*) AS qtd_linhas,
       coalesce(sum(valor_brl) FILTER (valor_brl > 0), 0) AS total_compras,
       coalesce(sum(valor_brl) FILTER (valor_brl < 0), 0) AS total_creditos,
       sum(sum(valor_brl)) OVER history AS saldo,
       date_diff('month', lag(vencimento) OVER history, vencimento) AS meses_desde_anterior
FROM {{billed_lines}} GROUP BY arquivo_origem, conta, vencimento
WINDOW history AS (PARTITION BY conta ORDER BY arquivo_origem)
