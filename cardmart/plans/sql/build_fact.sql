WITH raw AS (FROM statement_lines)
SELECT * EXCLUDE (data_completa, nome_titular, final_cartao, nome_categoria, nome_estabelecimento)
FROM {{keyed_lines}}
