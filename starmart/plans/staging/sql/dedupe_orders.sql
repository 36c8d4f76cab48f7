-- One header per order, for the orders whose headers agree.
SELECT * FROM (SELECT DISTINCT * FROM typed_orders) QUALIFY count(*) OVER (PARTITION BY id_pedido) = 1
