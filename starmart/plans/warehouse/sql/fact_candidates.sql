-- The sales lines that have a date, a customer and a product, and whether they have all their amounts.
SELECT id_pedido AS numero_pedido, id_cliente, id_produto, seller.id_loja, seller.id_vendedor,
       customer.id_cidade AS id_cidade_cliente, store.id_cidade AS id_cidade_loja,
       coalesce(nome_transportadora, 'NÃO INFORMADO') AS nome_transportadora, sk_faixa_etaria, data_pedido,
       data_entrega, quantidade, valor_bruto, valor_desconto, valor_liquido, valor_frete,
       (data_entrega - data_pedido)::INTEGER AS prazo_entrega_dias, valor_total_pedido,
       valor_bruto IS NOT NULL AND valor_desconto IS NOT NULL AND valor_liquido IS NOT NULL AS fits
FROM sales_lines sale
JOIN dim_customer customer USING (id_cliente)
JOIN dim_product USING (id_produto)
LEFT JOIN dim_seller seller ON seller.id_vendedor = sale.id_vendedor
LEFT JOIN dim_store store ON store.id_loja = seller.id_loja
LEFT JOIN dim_carrier ON nome_transportadora = transportadora
WHERE data_pedido IS NOT NULL
