SELECT nome_titular, qtd_compras, total_gasto, ticket_medio FROM {{dashboard_holders}} WHERE visual = 'resumo'
