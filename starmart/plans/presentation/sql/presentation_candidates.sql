-- Every order line with each header and delivery of its order, before any is refused.
WITH headers AS (
    SELECT read_id(id_pedido) AS sale, read_date(data_pedido) AS dt_venda, read_id(id_cliente) AS buyer,
           read_id(id_vendedor) AS seller, id_vendedor IS NOT NULL AND seller IS NULL AS bad_header
    FROM pedidos
), drops AS (
    SELECT read_id(id_pedido) AS sale, read_date(data_entrega) AS delivered, left(transportadora, 3) AS prefix,
           read_count(prefix) AS id_transporte,
           (data_entrega IS NOT NULL AND delivered IS NULL) OR (prefix IS NOT NULL AND id_transporte IS NULL)
               AS bad_delivery
    FROM entregas
), items AS (
    SELECT read_id(id_pedido) AS sale, read_id(id_produto) AS item, read_count(quantidade) AS units,
           read_money(preco_unitario) AS price, read_money(desconto) AS discount,
           CASE WHEN price IS NULL THEN NULL
                WHEN units = 0 THEN 0
                ELSE try_cast(replace(preco_unitario, ',', '.') AS DECIMAL(28, 15)) * units END AS exact_total,
           try_cast(round(exact_total, 2) AS DECIMAL(14, 2)) AS valor_total,
           try_cast(discount AS DECIMAL(14, 2)) AS valor_desconto,
           (quantidade IS NOT NULL AND units IS NULL) OR (preco_unitario IS NOT NULL AND price IS NULL)
               OR (desconto IS NOT NULL AND valor_desconto IS NULL)
               OR (units IS NOT NULL AND price IS NOT NULL AND valor_total IS NULL) AS bad_line
    FROM itens_pedidos
)
SELECT dt_venda, delivered AS dt_envio, delivered AS dt_entrega, buyer AS id_cliente,
       coalesce(c.bucket, 0) AS id_fx_etaria,
       c.id_cidade AS id_cidade_cli, item AS id_produto, seller AS id_vendedor, staff.id_loja,
       shop.id_cidade AS id_cidade_loja, shop.gerente AS id_gerente, id_transporte, units AS quantidade,
       valor_total, NULL::DECIMAL(14, 2) AS valor_frete, valor_desconto,
       bad_header OR bad_line OR coalesce(bad_delivery, false) AS unreadable
FROM items
JOIN headers USING (sale)
LEFT JOIN drops USING (sale)
LEFT JOIN current_buyers c ON c.id_cliente = buyer
LEFT JOIN (
    SELECT * FROM seller_records SEMI JOIN first_load USING (step)
    QUALIFY step = max(step) OVER (PARTITION BY id_vendedor)
) staff ON staff.id_vendedor = seller
LEFT JOIN (
    SELECT * FROM store_records SEMI JOIN first_load USING (step)
    QUALIFY step = max(step) OVER (PARTITION BY id_loja)
) shop ON shop.id_loja = staff.id_loja
