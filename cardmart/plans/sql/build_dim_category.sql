SELECT row_number() OVER (ORDER BY nome_categoria) AS id_categoria, *
FROM (SELECT DISTINCT nome_categoria FROM {{clean_statements}})
