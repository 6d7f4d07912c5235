SELECT nome_titular,
       row_number() OVER (PARTITION BY nome_titular ORDER BY sum(valor_brl) DESC, nome_estabelecimento) AS posicao,
       nome_estabelecimento, count(*) AS qtd_visitas, sum(valor_brl) AS total_gasto,
       sum(valor_brl) / sum(sum(valor_brl)) OVER (PARTITION BY nome_titular) AS fracao
FROM {{wide_purchases}} WHERE has_holder AND has_merchant
GROUP BY nome_titular, nome_estabelecimento QUALIFY posicao <= 10
