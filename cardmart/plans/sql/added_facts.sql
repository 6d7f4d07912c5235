-- The fact rows that a relation named clean adds to the stored warehouse, numbered from 1.
WITH ids AS (SELECT dimensao, chave, final_cartao, min(id) AS id FROM {{merged_dimensions}} GROUP BY ALL)
SELECT row_number() OVER (ORDER BY arquivo_origem, linha_origem) AS place,
       dates.id AS id_data, cards.id AS id_titular, categories.id AS id_categoria, merchants.id AS id_estabelecimento,
       valor_brl, valor_usd, cotacao, parcela_texto, num_parcela, total_parcelas, arquivo_origem, linha_origem
FROM clean
JOIN ids AS dates ON dates.dimensao = 'dim_data' AND dates.chave IS NOT DISTINCT FROM data_completa::VARCHAR
JOIN ids AS cards ON cards.dimensao = 'dim_titular' AND cards.chave = nome_titular
    AND cards.final_cartao = clean.final_cartao
JOIN ids AS categories ON categories.dimensao = 'dim_categoria' AND categories.chave = nome_categoria
JOIN ids AS merchants ON merchants.dimensao = 'dim_estabelecimento' AND merchants.chave = nome_estabelecimento
