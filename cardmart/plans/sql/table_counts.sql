SELECT tabela, qtd_linhas FROM {{table_checksums}}
