SELECT 'dim_data' AS tabela, count(*) AS qtd_linhas,
       6 * count(*) - count(data_completa) - count(dia) - count(mes) - count(trimestre) - count(ano)
           - count(dia_semana) AS qtd_nulos,
       coalesce(sum(length(dia_semana)), 0)::BIGINT AS qtd_caracteres, NULL::DECIMAL(28, 2) AS total_brl
FROM dim_data
UNION ALL
SELECT 'dim_titular', count(*), 2 * count(*) - count(nome_titular) - count(final_cartao),
       coalesce(sum(length(concat(nome_titular, final_cartao))), 0)::BIGINT, NULL
FROM dim_titular
UNION ALL
SELECT 'dim_categoria', count(*), count(*) - count(nome_categoria),
       coalesce(sum(length(nome_categoria)), 0)::BIGINT, NULL
FROM dim_categoria
UNION ALL
SELECT 'dim_estabelecimento', count(*), count(*) - count(nome_estabelecimento),
       coalesce(sum(length(nome_estabelecimento)), 0)::BIGINT, NULL
FROM dim_estabelecimento
UNION ALL
SELECT 'fato_transacao', count(*), 3 * count(*) - count(parcela_texto) - count(num_parcela) - count(total_parcelas),
       coalesce(sum(length(parcela_texto)), 0)::BIGINT, sum(valor_brl)
FROM fato_transacao
