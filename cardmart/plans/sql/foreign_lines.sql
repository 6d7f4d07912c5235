FROM fato_transacao WHERE sign(valor_usd) = 1
