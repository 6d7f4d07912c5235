WITH raw AS (FROM statement_lines) FROM {{cleaned}}
