-- Each store's open orders on each calendar date.
WITH journeys AS (
    SELECT id_pedido, id_loja, data_pedido, valor_total, max(data_entrega) AS done
    FROM dedupe_orders JOIN dim_seller USING (id_vendedor) JOIN typed_deliveries USING (id_pedido)
    GROUP BY ALL
), store_days AS (
    SELECT id_loja, unnest((SELECT list(data) FROM dim_calendar)) AS data FROM dim_store
)
SELECT s.id_loja, data, count(id_pedido) AS open_orders, coalesce(sum(valor_total), 0)::DECIMAL(28, 2) AS open_value
FROM store_days s LEFT JOIN journeys j ON j.id_loja = s.id_loja AND data >= data_pedido AND data < done
GROUP BY ALL
