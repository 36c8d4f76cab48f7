-- The order headers of the feed and of the received files.
SELECT * FROM pedidos UNION ALL SELECT * FROM received_orders
