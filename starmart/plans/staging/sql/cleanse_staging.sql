-- Every row of the eight feeds after cleansing.
SELECT 'clientes' AS tabela, id_cliente AS c1, trim(nome, ' ') AS c2, trim(data_nascimento, ' ') AS c3,
       upper(trim(sexo, ' ')) AS c4, trim(id_cidade, ' ') AS c5
FROM clientes
UNION ALL
SELECT 'cidades', id_cidade, trim(nome_cidade, ' '), upper(trim(uf, ' ')), NULL, NULL FROM cidades
UNION ALL
SELECT 'produtos', id_produto, trim(nome, ' '), trim(categoria, ' '), trim(marca, ' '),
       replace(trim(preco_unitario, ' '), ',', '.')
FROM produtos
UNION ALL
SELECT 'lojas', id_loja, trim(nome, ' '), trim(id_cidade, ' '), trim(gerente, ' '), NULL FROM lojas
UNION ALL
SELECT 'vendedores', id_vendedor, trim(nome, ' '), trim(id_loja, ' '), NULL, NULL FROM vendedores
UNION ALL
SELECT 'pedidos', id_pedido, trim(id_cliente, ' '), trim(id_vendedor, ' '), trim(data_pedido, ' '),
       replace(trim(valor_total, ' '), ',', '.')
FROM pedidos
UNION ALL
SELECT 'itens_pedidos', id_pedido, trim(id_produto, ' '), replace(trim(quantidade, ' '), ',', '.'),
       replace(trim(preco_unitario, ' '), ',', '.'), replace(trim(desconto, ' '), ',', '.')
FROM itens_pedidos
UNION ALL
SELECT 'entregas', id_entrega, id_pedido, trim(data_entrega, ' '), upper(trim(transportadora, ' ')),
       replace(trim(custo_frete, ' '), ',', '.')
FROM entregas
