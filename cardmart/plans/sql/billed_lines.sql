-- Cleaned lines with the account and due date that their path names.
SELECT *, regexp_extract(arquivo_origem, '(?s)^(.*)/', 1) AS conta,
       try_cast(regexp_extract(arquivo_origem, '(?:^|/)Fatura_(\d{4}-\d\d-\d\d)\.csv$', 1) AS DATE) AS vencimento
FROM {{clean_statements}}
