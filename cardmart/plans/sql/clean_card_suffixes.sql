SELECT arquivo_origem, linha_origem, final_cartao FROM {{clean_statements}}
