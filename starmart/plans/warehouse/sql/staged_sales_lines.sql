-- The sales lines of the feeds together with the received files.
-- read pedidos from enlarged_orders
-- read itens_pedidos from enlarged_order_lines
-- read entregas from enlarged_deliveries
SELECT * FROM sales_lines
