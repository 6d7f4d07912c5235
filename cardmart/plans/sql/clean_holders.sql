SELECT arquivo_origem, linha_origem, nome_titular FROM {{clean_statements}}
