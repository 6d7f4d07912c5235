SELECT nome_titular, total_gasto, pct_titular FROM {{dashboard_holders}} WHERE visual = 'resumo'
