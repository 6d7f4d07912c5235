WITH uses AS (
    SELECT unnest(['dim_data', 'dim_titular', 'dim_categoria', 'dim_estabelecimento']) AS name,
           unnest([id_data, id_titular, id_categoria, id_estabelecimento]) AS id
    FROM fato_transacao
), members AS (
    SELECT 'dim_data' AS name, id_data AS id FROM dim_data
    UNION ALL SELECT 'dim_titular', id_titular FROM dim_titular
    UNION ALL SELECT 'dim_categoria', id_categoria FROM dim_categoria
    UNION ALL SELECT 'dim_estabelecimento', id_estabelecimento FROM dim_estabelecimento
), orphans AS (FROM uses ANTI JOIN members USING (name, id)),
   unused AS (FROM members ANTI JOIN uses USING (name, id)),
   repeated AS (SELECT name, id FROM members GROUP BY ALL HAVING count(*) > 1)
SELECT dimensao,
       (SELECT count(*) FROM orphans WHERE name = dimensao) AS qtd_orfaos,
       (SELECT count(DISTINCT id) FROM orphans WHERE name = dimensao) AS qtd_ids_ausentes,
       (SELECT count(*) FROM repeated WHERE name = dimensao) AS qtd_ids_repetidos,
       (SELECT count(*) FROM unused WHERE name = dimensao) AS qtd_sem_uso,
       dimensao NOT IN (SELECT name FROM orphans UNION SELECT name FROM repeated) AS valida
FROM unnest(['dim_data', 'dim_titular', 'dim_categoria', 'dim_estabelecimento']) AS names(dimensao)
