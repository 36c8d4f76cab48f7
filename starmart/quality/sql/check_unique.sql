-- The natural keys that are on more than one row.
WITH keyed(tabela, chave, others) AS (
    SELECT 'gerentes', id_gerente, [nome_gerente] FROM gerentes
    UNION ALL SELECT 'clientes', read_id(id_cliente)::VARCHAR, [nome, data_nascimento, sexo, id_cidade] FROM clientes
    UNION ALL SELECT 'cidades', read_id(id_cidade)::VARCHAR, [nome_cidade, uf] FROM cidades
    UNION ALL SELECT 'produtos', read_id(id_produto)::VARCHAR, [nome, categoria, marca, preco_unitario] FROM produtos
    UNION ALL SELECT 'lojas', read_id(id_loja)::VARCHAR, [nome, id_cidade, gerente] FROM lojas
    UNION ALL SELECT 'vendedores', read_id(id_vendedor)::VARCHAR, [nome, id_loja] FROM vendedores
    UNION ALL
    SELECT 'pedidos', read_id(id_pedido)::VARCHAR, [id_cliente, id_vendedor, data_pedido, valor_total] FROM pedidos
    UNION ALL
    SELECT 'entregas', read_id(id_entrega)::VARCHAR, [id_pedido, data_entrega, transportadora, custo_frete]
    FROM entregas
)
SELECT tabela, chave, count(*) AS row_count, count(DISTINCT others) AS versions
FROM keyed
WHERE chave IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
