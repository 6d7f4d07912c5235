SELECT arquivo_origem, linha_origem, nome_categoria FROM {{clean_statements}}
