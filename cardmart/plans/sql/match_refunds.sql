-- Walks each group line by line, with a stack of its purchases that are still open.
WITH RECURSIVE lines AS (
    SELECT id_transacao, data_completa, valor_brl, min(id_transacao) OVER same AS grp,
           row_number() OVER (same ORDER BY data_completa, valor_brl DESC, id_transacao) AS step
    FROM {{wide_fact}} WHERE valor_brl != 0 AND data_completa IS NOT NULL
    WINDOW same AS (PARTITION BY id_titular, id_estabelecimento, abs(valor_brl))
    QUALIFY min(valor_brl) OVER same < 0
), walk AS (
    SELECT DISTINCT grp, 1::BIGINT AS step, []::STRUCT(id BIGINT, bought DATE)[] AS stack FROM lines
    UNION ALL
    SELECT grp, step + 1, if(valor_brl > 0, [{id: id_transacao, bought: data_completa}] || stack, stack[2:])
    FROM walk JOIN lines USING (grp, step)
), taken AS (
    SELECT id_transacao, stack[1].id AS id_compra, data_completa - stack[1].bought AS dias
    FROM walk JOIN lines USING (grp, step)
)
SELECT id_transacao AS id_estorno, valor_brl, id_compra, dias
FROM {{credits}} LEFT JOIN taken USING (id_transacao)
