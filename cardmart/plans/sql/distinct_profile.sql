SELECT count(*) AS qtd_linhas, count(DISTINCT nome_categoria) AS qtd_categorias,
       count(DISTINCT nome_estabelecimento) AS qtd_estabelecimentos, count(DISTINCT nome_titular) AS qtd_titulares
FROM {{clean_statements}}
