WITH raw AS (FROM statement_lines), fields AS (
    SELECT arquivo_origem, linha_origem,
           unnest(['data_compra', 'valor_brl', 'valor_usd', 'cotacao', 'parcela_texto']) AS campo,
           unnest([data_compra, valor_brl, valor_usd, cotacao, parcela_texto]) AS valor_original,
           unnest([data_completa IS NULL, brl IS NULL, usd IS NULL, rate IS NULL, installment IS NULL]) AS lost
    FROM {{read_values}}
)
SELECT * EXCLUDE (lost), if(valor_original IS NULL, 'ausente', 'ilegivel') AS motivo FROM fields WHERE lost
