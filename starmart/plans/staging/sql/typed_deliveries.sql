-- The deliveries that have a readable order id.
SELECT read_id(d.id_entrega) AS id_entrega, read_id(d.id_pedido) AS id_pedido,
       read_date(d.data_entrega) AS data_entrega, upper(trim(d.transportadora, ' ')) AS transportadora,
       read_money(d.custo_frete) AS custo_frete
FROM entregas d
WHERE read_id(d.id_pedido) IS NOT NULL
