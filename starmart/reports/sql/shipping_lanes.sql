-- Sales, freight and lead time between store and customer states.
WITH lanes AS (
    SELECT site.uf AS uf_loja, home.uf AS uf_cliente, count(DISTINCT numero_pedido) AS order_count,
           sum(valor_liquido)::DECIMAL(28, 2) AS net, coalesce(sum(valor_frete), 0)::DECIMAL(28, 2) AS freight,
           avg(prazo_entrega_dias) AS mean_days
    FROM fact_sales
    JOIN dim_city site ON site.id_cidade = id_cidade_loja
    JOIN dim_city home ON home.id_cidade = id_cidade_cliente
    GROUP BY ALL
)
SELECT * EXCLUDE (mean_days), CASE WHEN net > 0 THEN freight::DOUBLE / net::DOUBLE END AS freight_share, mean_days
FROM lanes
