-- The data records of the readable files, as raw text under the standard column names.
WITH fields AS (
    FROM {{file_fields}}
    WHERE arquivo_origem IN (SELECT arquivo_origem FROM {{validate_statement_files}} WHERE legivel)
), headers AS (
    SELECT arquivo_origem, list_position({{standard_header}}, field) AS slot, min(place) AS place
    FROM fields WHERE record = 0 GROUP BY arquivo_origem, field
), cells AS (
    SELECT arquivo_origem, record AS linha_origem, slot,
           if(field IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None',
                        'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'),
              NULL, field) AS cell
    FROM fields LEFT JOIN headers USING (arquivo_origem, place) WHERE record > 0
)
SELECT arquivo_origem, linha_origem,
       max(cell) FILTER (slot = 1) AS data_compra,
       max(cell) FILTER (slot = 2) AS nome_titular,
       max(cell) FILTER (slot = 3) AS final_cartao,
       max(cell) FILTER (slot = 4) AS nome_categoria,
       max(cell) FILTER (slot = 5) AS nome_estabelecimento,
       max(cell) FILTER (slot = 6) AS parcela_texto,
       max(cell) FILTER (slot = 7) AS valor_usd,
       max(cell) FILTER (slot = 8) AS cotacao,
       max(cell) FILTER (slot = 9) AS valor_brl
FROM cells GROUP BY ALL
