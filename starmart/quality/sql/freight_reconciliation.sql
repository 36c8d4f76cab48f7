-- The orders whose freight in the fact differs from what was charged.
WITH charges AS (
    SELECT id_pedido, coalesce(sum(custo_frete), 0)::DECIMAL(28, 2) AS charged FROM typed_deliveries GROUP BY ALL
), compared AS (
    SELECT id_pedido, charged, coalesce(sum(valor_frete), 0)::DECIMAL(28, 2) AS allocated,
           count(numero_pedido) AS fact_rows
    FROM charges LEFT JOIN fact_sales ON numero_pedido = id_pedido
    GROUP BY ALL
)
SELECT *, (charged - allocated)::DECIMAL(28, 2) AS difference,
       CASE WHEN fact_rows = 0 THEN 'not_in_fact'
            WHEN abs(difference) * 200 <= fact_rows THEN 'rounding'
            ELSE 'unallocated' END AS cause
FROM compared
WHERE difference <> 0
