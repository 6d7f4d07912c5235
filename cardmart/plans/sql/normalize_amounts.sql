SELECT arquivo_origem, linha_origem, valor_brl, valor_usd, cotacao FROM {{clean_statements}}
