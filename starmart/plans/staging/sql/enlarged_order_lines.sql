-- The order lines of the feed and of the received files.
SELECT * FROM itens_pedidos UNION ALL SELECT * FROM received_order_lines
