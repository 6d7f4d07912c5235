-- The rows of a relation named raw, beside what can be read from their text; null where nothing can.
WITH stripped AS (
    SELECT *, regexp_replace(COLUMNS('^(nome_.*|final_cartao|parcela_texto|valor_.*|cotacao)$'),
                             '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g') AS 'bare_\1'
    FROM raw
), pairs AS (
    SELECT *, '[+-]?(\d+[.,]?\d*|[.,]\d+)([eE][+-]?\d+)?' AS number,
           regexp_extract(bare_parcela_texto, '^([+-]?\d+)[\s\v\x{85}\pZ]*/[\s\v\x{85}\pZ]*([+-]?\d+)$',
                          ['n', 't']) AS pair
    FROM stripped
)
SELECT *,
       if(regexp_full_match(data_compra, '\d\d?/\d\d?/\d{4}') AND NOT ends_with(data_compra, '0000'),
          try_strptime(data_compra, '%d/%m/%Y')::DATE, NULL) AS data_completa,
       if(regexp_full_match(bare_valor_brl, number),
          try_cast(replace(bare_valor_brl, ',', '.') AS DECIMAL(18, 2)), NULL) AS brl,
       if(regexp_full_match(bare_valor_usd, number),
          try_cast(replace(bare_valor_usd, ',', '.') AS DECIMAL(18, 2)), NULL) AS usd,
       if(regexp_full_match(bare_cotacao, number),
          try_cast(replace(bare_cotacao, ',', '.') AS DECIMAL(18, 4)), NULL) AS rate,
       CASE WHEN lower(bare_parcela_texto) IN ('única', 'unica', '') THEN [1, 1]
            WHEN try_cast(pair.n AS INT) IS NOT NULL AND try_cast(pair.t AS INT) IS NOT NULL
            THEN [try_cast(pair.n AS INT), try_cast(pair.t AS INT)] END AS installment
FROM pairs
