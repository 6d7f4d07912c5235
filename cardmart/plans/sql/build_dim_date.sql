SELECT row_number() OVER (ORDER BY data_completa NULLS LAST) AS id_data, *
FROM (SELECT DISTINCT data_completa, dia, mes, trimestre, ano, dia_semana FROM {{clean_statements}})
