-- The readable ids that name no row of the feed they point at.
WITH homes(coluna, home) AS (
    VALUES ('id_cidade', 'cidades'), ('id_loja', 'lojas'), ('id_cliente', 'clientes'),
           ('id_vendedor', 'vendedores'), ('id_produto', 'produtos'), ('id_pedido', 'pedidos')
), ids AS (
    SELECT tabela, coluna, read_id(valor) AS missing_id, tabela = home AS defines
    FROM feed_cells JOIN homes USING (coluna)
)
SELECT tabela, coluna, missing_id, count(*) AS row_count
FROM ids ANTI JOIN (SELECT * FROM ids WHERE defines) USING (coluna, missing_id)
WHERE missing_id IS NOT NULL
GROUP BY ALL
