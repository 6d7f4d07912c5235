SELECT 4 - grouping(ano) - grouping(trimestre) - grouping(mes) - grouping(dia) AS nivel, ano, trimestre, mes, dia,
       nullif(count(*) FILTER (valor_brl > 0), 0) AS qtd_compras,
       sum(valor_brl) FILTER (valor_brl > 0) AS total_gasto,
       nullif(count(DISTINCT id_titular) FILTER (valor_brl > 0), 0) AS qtd_cartoes,
       sum(valor_brl) FILTER (valor_brl < 0) AS total_estornos
FROM {{wide_fact}} WHERE valor_brl != 0
GROUP BY ROLLUP (ano, trimestre, mes, dia) HAVING count(*) > 0
