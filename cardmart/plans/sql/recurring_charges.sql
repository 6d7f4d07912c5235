WITH charges AS (
    SELECT *, if(valor_usd > 0, 'USD', 'BRL') AS moeda, if(valor_usd > 0, valor_usd, valor_brl) AS preco
    FROM {{wide_purchases}} WHERE total_parcelas = 1 AND data_completa IS NOT NULL
), runs AS (
    SELECT *, inicio_mes - to_months(dense_rank() OVER (
        PARTITION BY id_titular, id_estabelecimento, moeda, preco ORDER BY inicio_mes)) AS run
    FROM charges
)
SELECT id_titular, id_estabelecimento, moeda, preco, min(data_completa) AS primeira_data,
       max(data_completa) AS ultima_data, count(DISTINCT inicio_mes) AS qtd_meses,
       count(*) AS qtd_cobrancas, sum(valor_brl) AS total_gasto
FROM runs GROUP BY id_titular, id_estabelecimento, moeda, preco, run HAVING qtd_meses >= 3
