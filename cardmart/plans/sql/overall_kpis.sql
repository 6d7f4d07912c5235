WITH lines AS (
    SELECT *, (valor_brl::DECIMAL(38, 2) * 200)::HUGEINT AS half_cents, if(valor_brl < 0, valor_brl, NULL) AS credit
    FROM fato_transacao
)
SELECT count(*) AS total_transacoes, sum(valor_brl) AS gasto_total_brl,
       sign(sum(half_cents)) * ((abs(sum(half_cents)) // count(*) + 1) // 2) * 0.01 AS ticket_medio,
       max(valor_brl) AS maior_compra, min(valor_brl) AS menor_compra,
       count(DISTINCT id_titular) AS qtd_titulares, count(DISTINCT id_categoria) AS qtd_categorias,
       count(credit) AS qtd_estornos, sum(credit) AS total_estornado
FROM lines
