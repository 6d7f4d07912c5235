WITH clean AS {{clean_statements}}
FROM fato_transacao
UNION ALL
SELECT (SELECT coalesce(max(id_transacao), 0) FROM fato_transacao) + place, * EXCLUDE (place, arquivo_origem, linha_origem)
FROM {{added_facts}}
