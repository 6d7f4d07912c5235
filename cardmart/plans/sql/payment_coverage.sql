WITH lines AS (
    SELECT *, valor_brl < 0 AND regexp_matches(lower(nome_estabelecimento), 'quita[cç][aã]o|pagamento') AS payment
    FROM {{billed_lines}} WHERE vencimento IS NOT NULL
), months AS (
    SELECT conta, date_trunc('month', vencimento)::DATE AS mes_fatura,
           coalesce(sum(valor_brl) FILTER (NOT payment), 0) AS billed,
           coalesce(-sum(valor_brl) FILTER (payment), 0) AS paid
    FROM lines GROUP BY ALL
)
SELECT bill.conta, bill.mes_fatura, bill.billed AS total_faturado, later.paid AS total_pago,
       if(bill.billed > 0, later.paid / bill.billed, NULL) AS fracao_paga,
       CASE WHEN later.conta IS NULL THEN 'sem_fatura_seguinte' WHEN bill.billed <= 0 THEN 'nada_devido'
            WHEN later.paid = 0 THEN 'sem_pagamento' WHEN later.paid < bill.billed THEN 'parcial'
            ELSE 'integral' END AS situacao
FROM months AS bill
LEFT JOIN months AS later ON later.conta = bill.conta AND later.mes_fatura = bill.mes_fatura + INTERVAL 1 MONTH
