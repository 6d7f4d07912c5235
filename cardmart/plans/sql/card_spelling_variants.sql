WITH spellings AS (SELECT nome_titular, final_cartao, count(*) AS qtd_linhas FROM {{clean_statements}} GROUP BY ALL)
SELECT *, first(nome_titular) OVER alike AS nome_usual, first(final_cartao) OVER alike AS final_usual
FROM spellings
WINDOW alike AS (
    PARTITION BY regexp_replace(strip_accents(upper(nome_titular)), '[\pZ\s]', '', 'g'),
                 ltrim(final_cartao, '0'), final_cartao = ''
    ORDER BY qtd_linhas DESC, nome_titular, final_cartao)
QUALIFY row_number() OVER alike > 1
