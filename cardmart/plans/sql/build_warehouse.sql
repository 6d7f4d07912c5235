WITH dim_data AS {{build_dim_date}}, dim_titular AS {{build_dim_holder}},
     dim_categoria AS {{build_dim_category}}, dim_estabelecimento AS {{build_dim_merchant}},
     fato_transacao AS {{build_fact}}
FROM {{table_checksums}}
