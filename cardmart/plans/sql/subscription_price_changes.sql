WITH runs AS {{recurring_charges}}
SELECT id_titular, id_estabelecimento, moeda, date_trunc('month', later.primeira_data)::DATE AS inicio_mes,
       earlier.preco AS preco_anterior, later.preco AS preco_novo,
       (later.preco - earlier.preco) / earlier.preco AS variacao,
       12 * (later.preco - earlier.preco)::DECIMAL(28, 2) AS impacto_anual
FROM runs AS earlier JOIN runs AS later USING (id_titular, id_estabelecimento, moeda)
WHERE date_diff('month', earlier.ultima_data, later.primeira_data) = 1
QUALIFY count(*) OVER (PARTITION BY id_titular, id_estabelecimento, moeda, inicio_mes) = 1
