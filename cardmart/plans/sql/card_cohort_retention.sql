WITH bought AS (
    SELECT *, min(inicio_mes) OVER (PARTITION BY id_titular) AS coorte, min(inicio_mes) OVER () AS first_month
    FROM {{wide_purchases}} WHERE data_completa IS NOT NULL AND num_parcela = 1
), sizes AS (SELECT coorte, count(DISTINCT id_titular) AS cards FROM bought GROUP BY ALL)
SELECT coorte, date_diff('month', coorte, inicio_mes) AS meses_depois, count(DISTINCT id_titular) AS qtd_cartoes,
       sum(valor_brl) AS total_gasto, count(DISTINCT id_titular) / max(cards) AS retencao,
       bool_or(coorte = first_month) AS ja_existiam
FROM bought JOIN sizes USING (coorte) GROUP BY ALL
