SELECT DISTINCT arquivo_origem, linha_origem, * EXCLUDE (arquivo_origem, linha_origem, recebido_em)
FROM statement_reissues
QUALIFY versao = max(versao) OVER (PARTITION BY arquivo_origem)
