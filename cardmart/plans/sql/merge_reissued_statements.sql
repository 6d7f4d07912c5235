FROM {{latest_reissues}}
UNION ALL BY NAME
SELECT * EXCLUDE (recebido_em), 1 AS versao
FROM statement_lines ANTI JOIN statement_reissues USING (arquivo_origem)
