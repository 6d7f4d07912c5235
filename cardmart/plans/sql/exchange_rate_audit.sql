WITH lines AS (SELECT *, valor_usd::DECIMAL(20, 2) * cotacao AS expected FROM {{wide_fact}} WHERE valor_usd > 0),
     days AS (SELECT data_completa, list(cotacao ORDER BY cotacao) AS rates FROM lines WHERE cotacao > 0 GROUP BY ALL)
SELECT id_transacao, data_completa, cotacao, abs(valor_brl) / valor_usd AS cotacao_implicita,
       cotacao <= 0 OR abs(valor_brl) NOT BETWEEN expected * 0.99 AND expected * 1.01 AS divergente,
       rates[(len(rates) + 1) // 2] AS cotacao_do_dia
FROM lines LEFT JOIN days USING (data_completa)
