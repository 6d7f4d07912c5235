WITH in_year AS (
    SELECT *, sum(valor_brl) OVER (PARTITION BY nome_titular) AS all_categories FROM {{wide_purchases}} WHERE ano = 2023
)
SELECT nome_titular, nome_categoria, sum(valor_brl) AS total_gasto, sum(valor_brl) / max(all_categories) AS pct_categoria
FROM in_year WHERE nome_categoria IN ('Refeições fora de casa', 'Mobilidade urbana', 'Hospedagem')
GROUP BY nome_titular, ROLLUP (nome_categoria)
