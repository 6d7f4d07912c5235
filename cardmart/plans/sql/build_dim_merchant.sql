SELECT row_number() OVER (ORDER BY nome_estabelecimento) AS id_estabelecimento, *
FROM (SELECT DISTINCT nome_estabelecimento FROM {{clean_statements}})
