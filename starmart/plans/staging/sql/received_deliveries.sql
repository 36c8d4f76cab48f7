-- The good deliveries of the received files.
SELECT c1 AS id_entrega, c2 AS id_pedido, c3 AS data_entrega, c4 AS transportadora, c5 AS custo_frete
FROM stage_file_drops
WHERE status = 'ok' AND arquivo = 'entregas.csv'
