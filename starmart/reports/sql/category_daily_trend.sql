-- Daily sales per category with trailing totals.
WITH days AS (
    SELECT coalesce(nullif(upper(categoria), ''), 'NÃO INFORMADO') AS category, data_pedido,
           sum(quantidade)::BIGINT AS units, sum(valor_liquido)::DECIMAL(28, 2) AS net
    FROM fact_sales JOIN dim_product USING (id_produto)
    GROUP BY ALL
)
SELECT d.*, (sum(e.net) FILTER (d.data_pedido - e.data_pedido < 7))::DECIMAL(28, 2) AS net_7_days,
       sum(e.net)::DECIMAL(28, 2) AS net_28_days
FROM days d JOIN days e ON e.category = d.category AND d.data_pedido - e.data_pedido BETWEEN 0 AND 27
GROUP BY ALL
