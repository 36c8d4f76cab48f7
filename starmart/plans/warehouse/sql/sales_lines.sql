-- Order lines with header, delivery and share of freight. The share is worked out in whole cents.
WITH joined AS (
    SELECT *, (custo_frete::DECIMAL(38, 2) * 100)::HUGEINT * quantidade AS cents, q.order_quantity::HUGEINT AS units
    FROM priced_lines
    JOIN order_quantity q USING (id_pedido)
    JOIN typed_orders USING (id_pedido)
    LEFT JOIN typed_deliveries USING (id_pedido)
)
SELECT id_pedido, id_produto, id_cliente, id_vendedor, data_pedido, data_entrega, transportadora, quantidade,
       valor_bruto, valor_desconto, valor_liquido,
       try_cast(CASE WHEN custo_frete IS NOT NULL AND units <> 0
                     THEN sign(cents) * sign(units) * ((2 * abs(cents) + abs(units)) // (2 * abs(units)))
                     ELSE 0 END::DECIMAL(36, 0) * 0.01 AS DECIMAL(18, 2)) AS valor_frete,
       valor_total AS valor_total_pedido
FROM joined
