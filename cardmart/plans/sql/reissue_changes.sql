WITH originals AS (FROM {{clean_statements}} SEMI JOIN statement_reissues USING (arquivo_origem)),
     corrected AS (WITH raw AS {{latest_reissues}} FROM {{cleaned}})
SELECT arquivo_origem, data_completa, nome_titular, final_cartao, nome_categoria, nome_estabelecimento,
       num_parcela, total_parcelas, valor_brl,
       count(*) FILTER (side = -1) AS qtd_antes, count(*) FILTER (side = 1) AS qtd_depois,
       sum(side * valor_brl::DECIMAL(28, 2)) AS diferenca_brl
FROM (SELECT *, -1 AS side FROM originals UNION ALL SELECT *, 1 FROM corrected)
GROUP BY ALL HAVING sum(side) != 0
