WITH placeholders AS (
    SELECT (SELECT coalesce(min(id_data) FILTER (data_completa IS NULL), max(id_data) + 1, 1)
            FROM dim_data) AS no_date,
           (SELECT coalesce(min(id_titular) FILTER (nome_titular = 'Desconhecido' AND final_cartao = ''),
                            max(id_titular) + 1, 1)
            FROM dim_titular) AS no_holder,
           (SELECT coalesce(min(id_categoria) FILTER (nome_categoria = 'Não categorizado'), max(id_categoria) + 1, 1)
            FROM dim_categoria) AS no_category,
           (SELECT coalesce(min(id_estabelecimento) FILTER (nome_estabelecimento = 'Não informado'),
                            max(id_estabelecimento) + 1, 1)
            FROM dim_estabelecimento) AS no_merchant
)
SELECT id_transacao,
       if(has_date, id_data, no_date) AS id_data,
       if(has_holder, id_titular, no_holder) AS id_titular,
       if(has_category, id_categoria, no_category) AS id_categoria,
       if(has_merchant, id_estabelecimento, no_merchant) AS id_estabelecimento,
       valor_brl, valor_usd, cotacao, parcela_texto, num_parcela, total_parcelas,
       (4 - list_count([has_date, has_holder, has_category, has_merchant]))::INT AS qtd_reparos
FROM {{wide_fact}}, placeholders
