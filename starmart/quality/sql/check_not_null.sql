-- Null, blank and unreadable values in the columns that the warehouse needs.
WITH required AS (
    SELECT tabela, unnest(colunas) AS coluna FROM (
        VALUES ('clientes', ['id_cliente', 'nome']), ('cidades', ['id_cidade', 'nome_cidade', 'uf']),
               ('produtos', ['id_produto', 'nome']), ('lojas', ['id_loja', 'nome', 'id_cidade']),
               ('vendedores', ['id_vendedor', 'id_loja']), ('pedidos', ['id_pedido', 'id_cliente', 'data_pedido']),
               ('itens_pedidos', ['id_pedido', 'id_produto', 'quantidade', 'preco_unitario']),
               ('entregas', ['id_pedido'])
    ) listed(tabela, colunas)
), failing AS (
    SELECT tabela, coluna, sum(row_count) AS n FROM check_conversions WHERE reason <> 'blank' GROUP BY ALL
)
SELECT r.tabela, r.coluna, count(c.coluna) AS row_count, count(c.coluna) - count(valor) AS nulls,
       count(*) FILTER (trim(valor, ' ') = '') AS blanks, coalesce(max(n), 0)::BIGINT AS unreadable
FROM required r LEFT JOIN feed_cells c USING (tabela, coluna) LEFT JOIN failing USING (tabela, coluna)
GROUP BY ALL
