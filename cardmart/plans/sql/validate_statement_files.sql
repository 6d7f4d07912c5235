WITH shapes AS (
    SELECT arquivo_origem, list(field ORDER BY place) FILTER (record = 0) AS header,
           max(place) AS widest, bool_or(unclosed) AS unclosed, {{standard_header}} AS standard
    FROM {{file_fields}} GROUP BY arquivo_origem
)
SELECT arquivo_origem,
       CASE WHEN NOT (string_split(arquivo_origem, '/')[-1] GLOB 'Fatura_*.csv') THEN 'ignorado'
            WHEN header IS NULL THEN 'vazio'
            WHEN unclosed THEN 'aspas_abertas'
            WHEN widest > len(header) THEN 'campos_demais'
            WHEN header != standard THEN 'outro_layout'
            ELSE 'ok' END AS situacao,
       situacao IN ('ok', 'outro_layout') AS legivel,
       if(legivel, 9 - len(list_intersect(header, standard)), NULL) AS qtd_ausentes
FROM statement_files LEFT JOIN shapes USING (arquivo_origem)
