-- The sales lines of the received files alone.
-- read pedidos from received_orders
-- read itens_pedidos from received_order_lines
-- read entregas from received_deliveries
SELECT * FROM sales_lines
