SELECT ['Data de Compra', 'Nome no Cartão', 'Final do Cartão', 'Categoria', 'Descrição', 'Parcela',
        'Valor (em US$)', 'Cotação (em R$)', 'Valor (em R$)']
