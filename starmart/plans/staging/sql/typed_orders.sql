-- The order headers that have a readable id.
SELECT read_id(o.id_pedido) AS id_pedido, read_id(o.id_cliente) AS id_cliente,
       read_id(o.id_vendedor) AS id_vendedor, read_date(o.data_pedido) AS data_pedido,
       read_money(o.valor_total) AS valor_total
FROM pedidos o
WHERE read_id(o.id_pedido) IS NOT NULL
