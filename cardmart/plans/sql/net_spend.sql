WITH lines AS (
    SELECT *, max(valor_brl) OVER (PARTITION BY id_titular, id_estabelecimento) > 0 AS ever_bought FROM {{wide_fact}}
)
SELECT nome_titular, ano, mes, sum(greatest(valor_brl, 0)) AS total_gasto,
       sum(if(ever_bought, least(valor_brl, 0), 0)) AS total_reembolsos,
       sum(if(ever_bought, 0, valor_brl)) AS total_pagamentos,
       sum(if(ever_bought, valor_brl, 0)) AS gasto_liquido
FROM lines WHERE has_holder AND has_date AND valor_brl != 0 GROUP BY ALL
