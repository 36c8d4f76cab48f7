-- Recency, frequency and spending per customer, each scored from 1 to 5.
WITH habits AS (
    SELECT id_cliente, (DATE '2024-12-31' - max(data_pedido))::INTEGER AS recency_days, count(*) AS frequency,
           coalesce(sum(valor_total), 0)::DECIMAL(28, 2) AS monetary
    FROM dedupe_orders
    WHERE id_cliente IS NOT NULL AND data_pedido <= DATE '2024-12-31'
    GROUP BY ALL
)
SELECT *, (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INTEGER AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM habits
