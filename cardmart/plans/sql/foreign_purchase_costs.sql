WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id_titular, id_data, id_estabelecimento, sign(valor_usd)
                                 ORDER BY valor_brl DESC, id_transacao) AS place
    FROM {{purchases}}
)
SELECT bought.id_transacao, bought.valor_usd, bought.valor_brl,
       fee.id_transacao AS id_tarifa, fee.valor_brl AS valor_tarifa,
       bought.valor_brl::DECIMAL(28, 2) + coalesce(fee.valor_brl, 0) AS custo_total,
       custo_total / bought.valor_usd AS cotacao_efetiva
FROM (FROM ranked WHERE valor_usd > 0) AS bought
LEFT JOIN (FROM ranked WHERE valor_usd = 0) AS fee USING (id_titular, id_data, id_estabelecimento, place)
