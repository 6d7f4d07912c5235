SELECT row_number() OVER (ORDER BY nome_titular, final_cartao) AS id_titular, *
FROM (SELECT DISTINCT nome_titular, final_cartao FROM {{clean_statements}})
