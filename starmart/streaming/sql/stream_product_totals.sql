-- Lines, units and net per known product.
SELECT id_produto, categoria, count(*) AS line_count,
       coalesce(sum(quantidade) FILTER (quantidade > 0), 0)::BIGINT AS units_sold,
       coalesce(-sum(quantidade) FILTER (quantidade < 0), 0)::BIGINT AS units_returned,
       sum(valor_liquido)::DECIMAL(28, 2) AS net
FROM typed_order_lines JOIN dim_product USING (id_produto)
WHERE valor_liquido IS NOT NULL
GROUP BY ALL
