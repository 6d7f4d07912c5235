-- The stored dimensions with the keys of a relation named clean merged in.
WITH stored AS (
    SELECT 'dim_data' AS dimensao, id_data AS id, data_completa::VARCHAR AS chave, NULL AS final_cartao FROM dim_data
    UNION ALL SELECT 'dim_titular', id_titular, nome_titular, final_cartao FROM dim_titular
    UNION ALL SELECT 'dim_categoria', id_categoria, nome_categoria, NULL FROM dim_categoria
    UNION ALL SELECT 'dim_estabelecimento', id_estabelecimento, nome_estabelecimento, NULL FROM dim_estabelecimento
), seen AS (
    SELECT DISTINCT unnest(['dim_data', 'dim_titular', 'dim_categoria', 'dim_estabelecimento']) AS dimensao,
           unnest([data_completa::VARCHAR, nome_titular, nome_categoria, nome_estabelecimento]) AS chave,
           unnest([NULL, final_cartao, NULL, NULL]) AS final_cartao
    FROM clean
)
SELECT stored.*, if(seen.dimensao IS NULL, 'mantida', 'revista') AS situacao
FROM stored LEFT JOIN seen ON stored.dimensao = seen.dimensao
    AND stored.chave IS NOT DISTINCT FROM seen.chave AND stored.final_cartao IS NOT DISTINCT FROM seen.final_cartao
UNION ALL
SELECT dimensao,
       (SELECT coalesce(max(id), 0) FROM stored WHERE stored.dimensao = added.dimensao)
           + row_number() OVER (PARTITION BY dimensao ORDER BY chave NULLS LAST, final_cartao),
       chave, final_cartao, 'nova'
FROM (FROM seen EXCEPT SELECT dimensao, chave, final_cartao FROM stored) AS added
