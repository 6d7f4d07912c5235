FROM statement_lines UNION ALL BY NAME FROM {{landed_lines}}
