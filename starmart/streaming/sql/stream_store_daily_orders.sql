-- Distinct headers and their value per date and store.
SELECT data_pedido, id_loja, count(*) AS headers, coalesce(sum(valor_total), 0)::DECIMAL(28, 2) AS order_value,
       max(valor_total) AS largest_order
FROM (SELECT DISTINCT * FROM typed_orders) LEFT JOIN dim_seller USING (id_vendedor)
WHERE data_pedido IS NOT NULL
GROUP BY ALL
