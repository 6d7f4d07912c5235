WITH bought AS (FROM {{wide_purchases}} WHERE has_category), quartiles AS (
    SELECT nome_categoria, amounts[(len(amounts) + 3) // 4] AS quartil_1, amounts[(3 * len(amounts) + 3) // 4] AS quartil_3
    FROM (SELECT nome_categoria, list(valor_brl ORDER BY valor_brl) AS amounts FROM bought GROUP BY ALL)
)
SELECT id_transacao, nome_categoria, valor_brl, quartil_1, quartil_3
FROM bought JOIN quartiles USING (nome_categoria)
WHERE valor_brl > 4 * quartil_3::DECIMAL(28, 2) - 3 * quartil_1::DECIMAL(28, 2)
