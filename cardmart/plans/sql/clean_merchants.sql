SELECT arquivo_origem, linha_origem, nome_estabelecimento FROM {{clean_statements}}
