-- For each order that the received files mention, its staged and its new rows, and what these do to it.
WITH parts(id, part, day) AS (
    SELECT read_id(id_pedido), 1, read_date(data_pedido) FROM pedidos
    UNION ALL SELECT read_id(id_pedido), 2, NULL FROM itens_pedidos
    UNION ALL SELECT read_id(id_pedido), 3, NULL FROM entregas
    UNION ALL SELECT read_id(id_pedido), 4, NULL FROM received_orders
    UNION ALL SELECT read_id(id_pedido), 5, NULL FROM received_order_lines
    UNION ALL SELECT read_id(id_pedido), 6, NULL FROM received_deliveries
)
SELECT id AS id_pedido, count(*) FILTER (part = 1) AS staged_headers, count(*) FILTER (part = 2) AS staged_lines,
       count(*) FILTER (part = 3) AS staged_deliveries, count(*) FILTER (part = 4) AS new_headers,
       count(*) FILTER (part = 5) AS new_lines, count(*) FILTER (part = 6) AS new_deliveries, min(day) AS first_ordered,
       CASE WHEN NOT (bool_or(part IN (1, 4)) AND bool_or(part IN (2, 5))) THEN 'waiting'
            WHEN min(part) > 3 THEN 'new'
            WHEN bool_or(part = 1) AND bool_or(part = 2) THEN 'restated' ELSE 'completed' END AS effect
FROM parts
WHERE id IS NOT NULL
GROUP BY id
HAVING max(part) > 3
