-- Sellers ranked within their store by yearly net.
WITH years AS (
    SELECT year(data_pedido)::INTEGER AS ano, id_vendedor, id_loja, nome_vendedor,
           count(DISTINCT numero_pedido) AS order_count, sum(valor_liquido)::DECIMAL(28, 2) AS net
    FROM fact_sales JOIN dim_seller USING (id_vendedor, id_loja)
    GROUP BY ALL
)
SELECT *, (rank() OVER (PARTITION BY ano, id_loja ORDER BY net DESC))::INTEGER AS store_rank,
       net::DOUBLE / nullif(sum(net) OVER (PARTITION BY ano, id_loja), 0)::DOUBLE AS store_share
FROM years
