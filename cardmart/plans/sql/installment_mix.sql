SELECT tipo_pagamento, count(*) AS qtd_compras, sum(valor_brl) AS total_gasto,
       (sum(half_cents) // count(*) + 1) // 2 * 0.01 AS valor_medio
FROM {{wide_purchases}} JOIN (SELECT id_transacao, tipo_pagamento FROM {{add_payment_type}}) USING (id_transacao)
GROUP BY ALL ORDER BY total_gasto DESC, tipo_pagamento
