SELECT id_transacao, data_completa, dia, mes, trimestre, ano, dia_semana, nome_titular, final_cartao,
       nome_categoria, nome_estabelecimento, valor_brl, valor_usd, cotacao, parcela_texto, num_parcela, total_parcelas
FROM {{wide_fact}} WHERE has_date AND has_holder AND has_category AND has_merchant
