-- The customers of each first-purchase month who order again so many months later.
WITH orders AS (
    SELECT *, date_trunc('month', min(data_pedido) OVER (PARTITION BY id_cliente))::DATE AS cohort_month
    FROM dedupe_orders
    WHERE id_cliente IS NOT NULL AND data_pedido IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT id_cliente) AS cohort_size FROM orders GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, data_pedido)::INTEGER AS months_since, cohort_size,
       count(DISTINCT id_cliente) AS active_customers, coalesce(sum(valor_total), 0)::DECIMAL(28, 2) AS order_value,
       count(DISTINCT id_cliente) / cohort_size AS retention
FROM orders JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
