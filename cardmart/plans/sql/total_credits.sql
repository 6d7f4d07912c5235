SELECT nome_titular, sum(valor_brl) AS total_estornos FROM {{wide_fact}} WHERE valor_brl < 0 GROUP BY ALL
