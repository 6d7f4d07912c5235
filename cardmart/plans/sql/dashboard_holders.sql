WITH bought AS {{wide_purchases}}
SELECT if(grouping(mes) = 0, 'mensal', 'resumo') AS visual, nome_titular, ano, mes,
       count(*) AS qtd_compras, sum(valor_brl) AS total_gasto, avg(valor_brl) AS ticket_medio,
       if(grouping(mes) = 0, NULL, sum(valor_brl) / (SELECT sum(valor_brl) FROM bought)) AS pct_titular
FROM bought GROUP BY nome_titular, GROUPING SETS ((), (ano, mes))
