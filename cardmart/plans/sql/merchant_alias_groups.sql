WITH RECURSIVE forms AS (
    SELECT id_estabelecimento AS id,
           upper(regexp_replace(regexp_replace(nome_estabelecimento, '^[A-Za-z]{1,4} *\*', ''), '[^A-Za-z]', '', 'g'))
               AS form
    FROM dim_estabelecimento
), variants AS (
    FROM forms WHERE form != ''
    UNION
    SELECT id, unnest([form[:cut - 1] || form[cut + 1:] FOR cut IN range(1, length(form) + 1)])
    FROM forms WHERE length(form) > 10
), links AS (
    SELECT unnest([variants.id, forms.id]) AS here, unnest([forms.id, variants.id]) AS there
    FROM variants JOIN forms USING (form)
), reach AS (
    SELECT id, id AS here FROM forms UNION SELECT id, there FROM reach JOIN links USING (here)
), spend AS (SELECT id_estabelecimento AS here, sum(valor_brl) AS amount FROM {{purchases}} GROUP BY ALL)
SELECT id AS id_estabelecimento, min(here) AS id_grupo, count(*) AS qtd_membros, coalesce(sum(amount), 0) AS total_grupo
FROM reach LEFT JOIN spend USING (here) GROUP BY id
