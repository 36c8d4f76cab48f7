-- The raw tables before and after a purge.
WITH sizes(tabela, rows_before, columns_after) AS (
    SELECT 'clientes', count(*), 5 FROM clientes UNION ALL SELECT 'cidades', count(*), 3 FROM cidades
    UNION ALL SELECT 'produtos', count(*), 5 FROM produtos UNION ALL SELECT 'lojas', count(*), 4 FROM lojas
    UNION ALL SELECT 'vendedores', count(*), 3 FROM vendedores
    UNION ALL SELECT 'pedidos', count(*), 5 FROM pedidos
    UNION ALL SELECT 'itens_pedidos', count(*), 5 FROM itens_pedidos
    UNION ALL SELECT 'entregas', count(*), 5 FROM entregas UNION ALL SELECT 'gerentes', count(*), 2 FROM gerentes
)
SELECT tabela, rows_before, 0::BIGINT AS rows_after, columns_after,
       (SELECT count(*) FROM fact_presentation) AS fact_rows
FROM sizes
