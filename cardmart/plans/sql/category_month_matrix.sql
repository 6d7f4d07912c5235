PIVOT (
    SELECT nome_categoria, ano, printf('mes_%02d', mes) AS heading, total_gasto
    FROM {{category_month_spend}} WHERE ano IS NOT NULL AND mes BETWEEN 1 AND 12
) ON heading IN ('mes_01', 'mes_02', 'mes_03', 'mes_04', 'mes_05', 'mes_06',
                 'mes_07', 'mes_08', 'mes_09', 'mes_10', 'mes_11', 'mes_12')
USING sum(total_gasto)
