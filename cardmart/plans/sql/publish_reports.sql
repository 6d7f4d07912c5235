SELECT 'overall_kpis' AS relatorio, count(*) AS qtd_linhas, sum(gasto_total_brl) AS total_controle FROM {{overall_kpis}}
UNION ALL SELECT 'spend_by_card', count(*), sum(total_gasto) FROM {{spend_by_card}}
UNION ALL SELECT 'spend_by_holder_month', count(*), sum(total_mes) FROM {{spend_by_holder_month}}
UNION ALL SELECT 'top_categories', count(*), sum(total_gasto) FROM {{top_categories}}
UNION ALL SELECT 'monthly_spend', count(*), sum(total_mes) FROM {{monthly_spend}}
UNION ALL SELECT 'compare_holders', count(*), sum(total_gasto) FROM {{compare_holders}}
UNION ALL SELECT 'top_merchants', count(*), sum(total_gasto) FROM {{top_merchants}}
UNION ALL SELECT 'installment_mix', count(*), sum(total_gasto) FROM {{installment_mix}}
UNION ALL SELECT 'spend_by_weekday', count(*), sum(total_gasto) FROM {{spend_by_weekday}}
UNION ALL SELECT 'credits_by_holder_category', count(*), sum(total_estornado) FROM {{credits_by_holder_category}}
UNION ALL SELECT 'foreign_transactions', count(*), sum(valor_brl) FROM {{foreign_transactions}}
UNION ALL SELECT 'quarterly_spend', count(*), sum(total_trimestre) FROM {{quarterly_spend}}
UNION ALL SELECT 'category_month_spend', count(*), sum(total_gasto) FROM {{category_month_spend}}
