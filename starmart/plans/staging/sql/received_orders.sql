-- The good order headers of the received files.
SELECT c1 AS id_pedido, c2 AS id_cliente, c3 AS id_vendedor, c4 AS data_pedido, c5 AS valor_total
FROM stage_file_drops
WHERE status = 'ok' AND arquivo = 'pedidos.csv'
