SELECT arquivo_origem, linha_origem FROM {{landed_lines}}
