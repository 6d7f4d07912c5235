FROM fato_transacao WHERE sign(valor_brl) = -1
