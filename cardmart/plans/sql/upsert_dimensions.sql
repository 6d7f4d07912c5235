WITH clean AS {{clean_statements}} FROM {{merged_dimensions}}
