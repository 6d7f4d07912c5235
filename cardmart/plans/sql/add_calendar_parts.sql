SELECT arquivo_origem, linha_origem, data_completa, dia, mes, trimestre, ano, dia_semana
FROM {{clean_statements}}
