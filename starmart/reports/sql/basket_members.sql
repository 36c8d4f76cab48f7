-- The distinct products that each order takes any units of.
SELECT DISTINCT id_pedido, id_produto FROM typed_order_lines WHERE quantidade > 0
