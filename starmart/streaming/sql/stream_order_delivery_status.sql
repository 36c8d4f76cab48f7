-- The delivery status of every order id in either feed.
WITH placed AS (
    SELECT id_pedido, min(data_pedido) AS data_pedido FROM typed_orders GROUP BY ALL
), delivered AS (
    SELECT id_pedido, max(data_entrega) AS data_entrega FROM typed_deliveries GROUP BY ALL
)
SELECT id_pedido, data_pedido, data_entrega, (data_entrega - data_pedido)::INTEGER AS lead_days,
       CASE WHEN placed.id_pedido IS NULL THEN 'no_order'
            WHEN delivered.id_pedido IS NULL THEN 'waiting'
            WHEN data_entrega IS NULL THEN 'undated'
            ELSE 'delivered' END AS status
FROM placed FULL JOIN delivered USING (id_pedido)
