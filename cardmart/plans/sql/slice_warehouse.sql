FROM fato_transacao
WHERE id_titular IN (SELECT id_titular FROM dim_titular WHERE nome_titular IN ('CARTAO EMPRESARIAL', 'Desconhecido'))
  AND id_data IN (SELECT id_data FROM dim_data WHERE ano = 2023)
