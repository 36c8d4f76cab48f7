-- The good order lines of the received files.
SELECT c1 AS id_pedido, c2 AS id_produto, c3 AS quantidade, c4 AS preco_unitario, c5 AS desconto
FROM stage_file_drops
WHERE status = 'ok' AND arquivo = 'itens_pedidos.csv'
