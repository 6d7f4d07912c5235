WITH RECURSIVE lines AS {{billed_lines}}, people AS (
    SELECT DISTINCT conta, nome_titular FROM lines
    WHERE lower(nome_titular) NOT IN ('desconhecido', 'cartao empresarial', '-', '')
), reach AS (
    SELECT DISTINCT conta, conta AS other FROM lines
    UNION
    SELECT reach.conta, there.conta
    FROM reach JOIN people AS here ON here.conta = other JOIN people AS there USING (nome_titular)
), households AS (SELECT conta, min(other) AS grupo, count(*) AS qtd_contas FROM reach GROUP BY conta),
   names AS (SELECT grupo, count(DISTINCT nome_titular) AS n FROM households LEFT JOIN people USING (conta) GROUP BY grupo),
   spend AS (SELECT grupo, sum(greatest(valor_brl, 0)) AS amount FROM households JOIN lines USING (conta) GROUP BY grupo)
SELECT conta, grupo, qtd_contas, n AS qtd_titulares, amount AS total_grupo
FROM households JOIN names USING (grupo) JOIN spend USING (grupo)
