SELECT nome_titular, nome_estabelecimento, data_completa, valor_usd, cotacao, valor_brl
FROM {{wide_fact}} WHERE has_holder AND has_merchant AND has_date AND valor_usd > 0
ORDER BY valor_brl DESC, id_transacao
