SELECT arquivo_origem, linha_origem, data_completa FROM {{clean_statements}}
