WITH facts AS (
    SELECT *, coalesce(
        try_cast(regexp_extract(arquivo_origem, '(?:^|/)Fatura_(\d{4}-\d\d-\d\d)\.csv$', 1) AS DATE)
            BETWEEN DATE '0001-01-01' AND DATE '2023-08-31', false) AS expired
    FROM fato_transacao LEFT JOIN fato_origem USING (id_transacao)
), uses AS (
    SELECT unnest(['dim_data', 'dim_titular', 'dim_categoria', 'dim_estabelecimento']) AS tabela,
           unnest([id_data, id_titular, id_categoria, id_estabelecimento]) AS id, expired
    FROM facts
), members AS (
    SELECT 'dim_data' AS tabela, id_data AS id FROM dim_data
    UNION ALL SELECT 'dim_titular', id_titular FROM dim_titular
    UNION ALL SELECT 'dim_categoria', id_categoria FROM dim_categoria
    UNION ALL SELECT 'dim_estabelecimento', id_estabelecimento FROM dim_estabelecimento
)
SELECT 'fato_transacao' AS tabela, id_transacao AS id, NOT expired AS ativa, expired AS arquivada FROM facts
UNION ALL
SELECT tabela, id, NOT coalesce(bool_and(expired), false), coalesce(bool_or(expired), false)
FROM members LEFT JOIN uses USING (tabela, id) GROUP BY ALL
