SELECT row_number() OVER ranking AS posicao, nome_estabelecimento, sum(valor_brl) AS total_gasto,
       sum(sum(valor_brl)) OVER ranking AS total_acumulado,
       total_acumulado / sum(sum(valor_brl)) OVER () AS fracao_acumulada
FROM {{wide_purchases}} WHERE has_merchant GROUP BY nome_estabelecimento
WINDOW ranking AS (ORDER BY sum(valor_brl) DESC, nome_estabelecimento)
