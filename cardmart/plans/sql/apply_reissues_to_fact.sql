WITH winners AS (
    SELECT arquivo_origem, versao
    FROM (SELECT arquivo_origem, max(versao) AS versao FROM stored_reissues GROUP BY ALL)
    LEFT JOIN (SELECT arquivo_origem, max(versao) AS loaded FROM fato_origem GROUP BY ALL) USING (arquivo_origem)
    WHERE loaded IS NULL OR versao > loaded
), raw AS (
    SELECT DISTINCT * EXCLUDE (recebido_em) FROM stored_reissues SEMI JOIN winners USING (arquivo_origem, versao)
), clean AS {{cleaned}}, used_ids AS (
    SELECT id_transacao FROM fato_transacao UNION ALL SELECT id_transacao FROM fato_origem
)
FROM fato_transacao LEFT JOIN fato_origem USING (id_transacao) ANTI JOIN winners USING (arquivo_origem)
UNION ALL
SELECT (SELECT coalesce(max(id_transacao), 0) FROM used_ids) + place, * EXCLUDE (place)
FROM {{added_facts}} JOIN winners USING (arquivo_origem)
