-- Each distinct dated delivery of a dated order, with its lead time.
SELECT *, (data_entrega - data_pedido)::INTEGER AS days
FROM (SELECT DISTINCT * FROM typed_deliveries) JOIN dedupe_orders USING (id_pedido)
WHERE days IS NOT NULL
