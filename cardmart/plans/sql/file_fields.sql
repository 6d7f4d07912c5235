-- Every field of every landed file. Record 0 is the header; blank lines are not counted.
WITH tokenized AS (
    SELECT arquivo_origem,
           regexp_extract_all(regexp_replace(conteudo, '^\x{FEFF}', '') || chr(13) || chr(10),
                              '(?:"(?:[^"]|"")*"?)?[^;\n]*(?:[;\n]|$)') AS tokens
    FROM statement_files
), tokens AS (
    SELECT arquivo_origem, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS seq FROM tokenized
), placed AS (
    SELECT arquivo_origem, seq, regexp_replace(token, '(?:;|\r?\n)$', '') AS written,
           count(*) FILTER (ends_with(token, chr(10))) OVER (
               PARTITION BY arquivo_origem ORDER BY seq
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS line
    FROM tokens WHERE token != ''
), kept AS (
    FROM placed
    QUALIFY count(*) OVER (PARTITION BY arquivo_origem, line) > 1
         OR NOT regexp_full_match(written, '[ \t]*')
), unquoted AS (
    SELECT *, regexp_extract(written, '(?s)^"((?:[^"]|"")*)("?)(.*)', ['body', 'closing', 'rest']) AS quoted
    FROM kept
)
SELECT arquivo_origem,
       dense_rank() OVER (PARTITION BY arquivo_origem ORDER BY line) - 1 AS record,
       row_number() OVER (PARTITION BY arquivo_origem, line ORDER BY seq) AS place,
       if(written ^@ '"', replace(quoted.body, '""', '"') || quoted.rest, written) AS field,
       written ^@ '"' AND quoted.closing = '' AS unclosed
FROM unquoted
