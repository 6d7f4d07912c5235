-- Purchases with their attributes. Half cents let a mean be rounded exactly, in integers.
SELECT *, (valor_brl::DECIMAL(38, 2) * 200)::HUGEINT AS half_cents,
       date_trunc('month', data_completa)::DATE AS inicio_mes
FROM {{wide_fact}} WHERE valor_brl > 0
