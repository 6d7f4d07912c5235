-- The cleaned rows of a relation named raw.
SELECT arquivo_origem, linha_origem, data_completa,
       day(data_completa) AS dia, month(data_completa) AS mes, quarter(data_completa) AS trimestre,
       year(data_completa) AS ano, dayname(data_completa) AS dia_semana,
       coalesce(bare_nome_titular, 'Desconhecido') AS nome_titular,
       coalesce(bare_final_cartao, '') AS final_cartao,
       coalesce(nullif(nullif(bare_nome_categoria, '-'), ''), 'Não categorizado') AS nome_categoria,
       coalesce(nullif(bare_nome_estabelecimento, '-'), 'Não informado') AS nome_estabelecimento,
       coalesce(brl, 0) AS valor_brl, coalesce(usd, 0) AS valor_usd, coalesce(rate, 0) AS cotacao,
       parcela_texto, installment[1] AS num_parcela, installment[2] AS total_parcelas
FROM {{read_values}}
