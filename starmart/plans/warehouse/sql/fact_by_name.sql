-- The warehouse fact with the names that its keys stand for.
SELECT numero_pedido, data_pedido, data_entrega, nome_cliente, descricao AS faixa_etaria,
       home.regiao AS regiao_cliente, nome_produto, nome_vendedor, nome_loja, site.regiao AS regiao_loja,
       nome_transportadora, quantidade, valor_bruto, valor_desconto, valor_liquido, valor_frete,
       prazo_entrega_dias
FROM fact_sales f
JOIN dim_customer USING (id_cliente)
JOIN dim_product USING (id_produto)
LEFT JOIN dim_seller USING (id_vendedor)
LEFT JOIN dim_store store ON store.id_loja = f.id_loja
LEFT JOIN age_bands band ON band.sk_faixa_etaria = f.sk_faixa_etaria
LEFT JOIN dim_city home ON home.id_cidade = id_cidade_cliente
LEFT JOIN dim_city site ON site.id_cidade = id_cidade_loja
