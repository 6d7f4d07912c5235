-- The fact that a full load makes of a relation named raw, with its natural keys.
SELECT row_number() OVER (ORDER BY arquivo_origem, linha_origem) AS id_transacao,
       dense_rank() OVER (ORDER BY data_completa NULLS LAST) AS id_data,
       dense_rank() OVER (ORDER BY nome_titular, final_cartao) AS id_titular,
       dense_rank() OVER (ORDER BY nome_categoria) AS id_categoria,
       dense_rank() OVER (ORDER BY nome_estabelecimento) AS id_estabelecimento,
       data_completa, nome_titular, final_cartao, nome_categoria, nome_estabelecimento,
       valor_brl, valor_usd, cotacao, parcela_texto, num_parcela, total_parcelas
FROM {{cleaned}}
