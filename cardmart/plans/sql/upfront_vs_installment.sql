SELECT rotulo AS pagamento, qtd_compras, total_gasto, fracao
FROM {{dashboard_behavior}} WHERE visual = 'pagamento' AND filtro_ano IS NULL
