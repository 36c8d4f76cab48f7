-- The calendar after both loads.
WITH written(step, text) AS (
    SELECT 1, data_pedido FROM pedidos UNION SELECT 1, data_entrega FROM entregas
    UNION SELECT 2, data_pedido FROM received_orders UNION SELECT 2, data_entrega FROM received_deliveries
), days AS (
    SELECT read_date(text) AS d, ['kept', 'inserted', 'updated'][bit_or(step)] AS action FROM written GROUP BY d
)
SELECT d AS id_data, year(d)::SMALLINT AS ano, month(d)::TINYINT AS mes, day(d)::TINYINT AS dia,
       quarter(d)::TINYINT AS trimestre, monthname(d) AS mes_nome, (dayofweek(d) + 1)::TINYINT AS dia_semana,
       action
FROM days
WHERE d IS NOT NULL
