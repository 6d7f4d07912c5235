WITH labelled AS (
    SELECT ano, valor_brl, unnest(['pagamento', 'dia_semana', 'estabelecimento']) AS visual,
           unnest([if(total_parcelas = 1, 'À Vista', 'Parcelado'), dia_semana, nome_estabelecimento]) AS rotulo
    FROM {{wide_purchases}}
), totals AS (
    SELECT filtro_ano, visual, rotulo, count(*) AS qtd_compras, sum(valor_brl) AS total_gasto
    FROM (SELECT *, NULL AS filtro_ano FROM labelled UNION ALL SELECT *, ano FROM labelled WHERE ano IS NOT NULL)
    GROUP BY ALL
)
SELECT *, total_gasto / sum(total_gasto) OVER (PARTITION BY filtro_ano, visual) AS fracao
FROM totals
QUALIFY visual != 'estabelecimento'
     OR row_number() OVER (PARTITION BY filtro_ano, visual ORDER BY total_gasto DESC, rotulo NULLS LAST) <= 10
