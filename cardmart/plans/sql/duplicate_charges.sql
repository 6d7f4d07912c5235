SELECT min(id_transacao) AS id_transacao, id_titular, id_estabelecimento, data_completa, valor_brl,
       count(*) AS qtd_linhas, sum(valor_brl) - valor_brl AS valor_excedente
FROM {{wide_purchases}} WHERE data_completa IS NOT NULL
GROUP BY id_titular, id_estabelecimento, data_completa, valor_brl, num_parcela, total_parcelas HAVING count(*) > 1
