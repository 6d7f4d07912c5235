WITH counts AS (
    SELECT id_estabelecimento, inicio_mes, nome_categoria, count(*) AS n
    FROM {{wide_purchases}} WHERE data_completa IS NOT NULL AND nome_categoria != 'Não categorizado' GROUP BY ALL
), months AS (
    SELECT id_estabelecimento, inicio_mes, first(nome_categoria ORDER BY n DESC, nome_categoria) AS winner, sum(n) AS n
    FROM counts GROUP BY ALL
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY id_estabelecimento ORDER BY inicio_mes)
            - row_number() OVER (PARTITION BY id_estabelecimento, winner ORDER BY inicio_mes) AS run
    FROM months
)
SELECT id_estabelecimento, min(inicio_mes) AS valido_de,
       lead(min(inicio_mes)) OVER (PARTITION BY id_estabelecimento ORDER BY min(inicio_mes)) AS valido_ate,
       winner AS nome_categoria, sum(n)::BIGINT AS qtd_compras
FROM runs GROUP BY id_estabelecimento, winner, run
