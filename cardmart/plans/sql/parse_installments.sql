SELECT arquivo_origem, linha_origem, parcela_texto, num_parcela, total_parcelas FROM {{clean_statements}}
