SELECT arquivo_origem, count(linha_origem) AS qtd_linhas,
       sum(count(linha_origem)) OVER ()::BIGINT AS total_linhas, count(*) OVER () AS total_arquivos
FROM {{validate_statement_files}} LEFT JOIN {{landed_lines}} USING (arquivo_origem)
WHERE legivel GROUP BY arquivo_origem
