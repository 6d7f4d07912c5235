SELECT *, if(total_parcelas = 1, 'À Vista', if(total_parcelas IN (2, 3, 4, 5, 6), 'Parcelado (2–6x)', 'Parcelado (7x+)'))
    AS tipo_pagamento
FROM fato_transacao
