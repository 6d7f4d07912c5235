-- Every fact row with the attributes of its dimensions, and whether each dimension knows its id.
FROM fato_transacao
LEFT JOIN (SELECT *, true AS has_date FROM dim_data) USING (id_data)
LEFT JOIN (SELECT *, true AS has_holder FROM dim_titular) USING (id_titular)
LEFT JOIN (SELECT *, true AS has_category FROM dim_categoria) USING (id_categoria)
LEFT JOIN (SELECT *, true AS has_merchant FROM dim_estabelecimento) USING (id_estabelecimento)
