FROM {{table_checksums}}
