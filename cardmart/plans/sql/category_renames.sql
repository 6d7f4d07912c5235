WITH now AS (SELECT DISTINCT nome_estabelecimento, nome_categoria AS categoria_nova FROM {{clean_statements}}),
earlier AS (
    SELECT *, count(*) OVER (PARTITION BY categoria_anterior) AS still_active
    FROM (SELECT DISTINCT nome_estabelecimento, nome_categoria AS categoria_anterior FROM {{wide_fact}})
    WHERE categoria_anterior NOT IN (SELECT categoria_nova FROM now)
      AND nome_estabelecimento IN (SELECT nome_estabelecimento FROM now)
)
SELECT categoria_anterior, categoria_nova, count(*) AS qtd_estabelecimentos, count(*) / max(still_active) AS fracao
FROM earlier JOIN now USING (nome_estabelecimento)
WHERE categoria_nova NOT IN (SELECT nome_categoria FROM dim_categoria)
GROUP BY ALL HAVING fracao > 0.5
