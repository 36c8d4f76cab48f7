-- Staged order lines and their units per fate.
WITH staged AS (
    SELECT read_id(id_pedido) AS sale, read_id(id_produto) AS item, read_count(quantidade) AS n FROM itens_pedidos
), attributed AS (
    SELECT * FROM typed_orders SEMI JOIN agreed_customers USING (id_cliente)
), judged(fate, n) AS (
    SELECT if(sale IS NULL, 'bad_order_id', 'bad_product_id'), n FROM staged WHERE sale IS NULL OR item IS NULL
    UNION ALL
    SELECT CASE WHEN id_pedido NOT IN (SELECT id_pedido FROM typed_orders) THEN 'no_order'
                WHEN id_produto NOT IN (SELECT id_produto FROM dim_product) THEN 'unknown_product'
                WHEN id_pedido NOT IN (SELECT id_pedido FROM attributed) THEN 'unknown_customer'
                WHEN id_pedido NOT IN (SELECT id_pedido FROM attributed WHERE data_pedido IS NOT NULL)
                THEN 'no_order_date'
                WHEN valor_bruto IS NULL OR valor_desconto IS NULL OR valor_liquido IS NULL THEN 'bad_amount'
                ELSE 'loaded' END,
           quantidade
    FROM priced_lines
), fates AS (
    SELECT unnest(['bad_order_id', 'bad_product_id', 'no_order', 'unknown_product', 'unknown_customer',
                   'no_order_date', 'bad_amount', 'loaded']) AS fate
)
SELECT fates.fate, count(judged.fate) AS line_count, coalesce(sum(n), 0)::BIGINT AS units
FROM fates LEFT JOIN judged USING (fate)
GROUP BY ALL
