-- The catalog in classes by cumulative share of net sales.
WITH earnings AS (
    SELECT id_produto, coalesce(sum(valor_liquido), 0)::DECIMAL(28, 2) AS net
    FROM dim_product LEFT JOIN fact_sales USING (id_produto)
    GROUP BY ALL
), placed AS (
    SELECT id_produto, row_number() OVER best_first AS place, sum(net) OVER best_first AS so_far,
           sum(net) OVER () AS earned
    FROM earnings
    WHERE net > 0
    WINDOW best_first AS (ORDER BY net DESC, id_produto)
)
SELECT id_produto, net, place, so_far::DECIMAL(28, 2) AS cumulative_net,
       CASE WHEN place IS NULL THEN 'none'
            WHEN 100 * (so_far - net) < 80 * earned THEN 'A'
            WHEN 100 * (so_far - net) < 95 * earned THEN 'B'
            ELSE 'C' END AS abc_class
FROM earnings LEFT JOIN placed USING (id_produto)
