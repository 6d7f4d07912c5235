WITH lines AS {{wide_fact}}, usual AS (
    SELECT id_estabelecimento, id_categoria AS usual_id
    FROM lines WHERE nome_categoria != 'Não categorizado' AND nome_estabelecimento NOT IN ('Não informado', '')
    GROUP BY id_estabelecimento, id_categoria
    QUALIFY row_number() OVER (PARTITION BY id_estabelecimento ORDER BY count(*) DESC, id_categoria) = 1
)
SELECT id_transacao, coalesce(usual_id, id_categoria) AS id_categoria, usual_id IS NOT NULL AS preenchida
FROM lines LEFT JOIN usual ON usual.id_estabelecimento = lines.id_estabelecimento AND nome_categoria = 'Não categorizado'
