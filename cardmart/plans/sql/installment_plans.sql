SELECT id_titular, id_estabelecimento, data_completa, total_parcelas,
       min(num_parcela) AS primeira_parcela, max(num_parcela) AS ultima_parcela,
       ultima_parcela - primeira_parcela + 1 - count(DISTINCT num_parcela) AS qtd_faltantes,
       count(*) - count(DISTINCT num_parcela) AS qtd_repetidas, sum(valor_brl) AS total_cobrado,
       first(valor_brl ORDER BY num_parcela DESC, valor_brl) AS valor_parcela,
       ultima_parcela = total_parcelas AS concluida
FROM {{wide_purchases}}
WHERE total_parcelas > 1 AND num_parcela BETWEEN 1 AND total_parcelas AND data_completa IS NOT NULL
GROUP BY id_titular, id_estabelecimento, data_completa, total_parcelas
