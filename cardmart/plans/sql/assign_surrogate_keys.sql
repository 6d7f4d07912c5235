SELECT row_number() OVER (ORDER BY arquivo_origem, linha_origem) AS id_transacao, arquivo_origem, linha_origem
FROM statement_lines
