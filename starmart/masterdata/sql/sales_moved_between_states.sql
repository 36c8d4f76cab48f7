-- Orders by the customer's state at the time and their state now.
WITH homes AS (
    SELECT h.*, uf FROM customer_city_history h LEFT JOIN dim_city USING (id_cidade)
)
SELECT coalesce(earlier.uf, 'Não informado') AS uf_then, coalesce(latest.uf, 'Não informado') AS uf_now,
       count(*) AS order_count, count(DISTINCT o.id_cliente) AS customers,
       coalesce(sum(valor_total), 0)::DECIMAL(28, 2) AS order_value
FROM dedupe_orders o
JOIN homes latest ON latest.id_cliente = o.id_cliente AND latest.valid_to IS NULL
LEFT JOIN homes earlier ON earlier.id_cliente = o.id_cliente
  AND coalesce(epoch_us(earlier.valid_from) <= epoch_us(data_pedido), true)
  AND coalesce(epoch_us(earlier.valid_to) > epoch_us(data_pedido), true)
WHERE data_pedido IS NOT NULL
GROUP BY ALL
