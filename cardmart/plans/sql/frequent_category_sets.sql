WITH RECURSIVE items AS (
    SELECT DISTINCT (id_titular, inicio_mes) AS basket, nome_categoria AS item
    FROM {{wide_purchases}} WHERE data_completa IS NOT NULL AND nome_categoria != 'Não categorizado'
), subsets AS (
    SELECT basket, [item] AS members FROM items
    UNION ALL
    SELECT basket, members || [item] FROM subsets JOIN items USING (basket) WHERE len(members) < 4 AND item > members[-1]
), counted AS (
    SELECT members, count(*) AS qtd_cestas, (SELECT count(DISTINCT basket) FROM items) AS baskets
    FROM subsets GROUP BY members
)
SELECT array_to_string(members, ' | ') AS categorias, len(members) AS tamanho, qtd_cestas, qtd_cestas / baskets AS suporte
FROM counted WHERE qtd_cestas * 20 >= baskets
