-- Net sales by month of order and of delivery.
WITH booked AS (
    SELECT date_trunc('month', data_pedido)::DATE AS month_start, sum(valor_liquido) AS ordered,
           sum(valor_liquido) FILTER (data_entrega IS NULL) AS lost
    FROM fact_sales
    GROUP BY ALL
), delivered AS (
    SELECT date_trunc('month', data_entrega)::DATE AS month_start, sum(valor_liquido) AS arrived
    FROM fact_sales
    WHERE data_entrega IS NOT NULL
    GROUP BY ALL
)
SELECT month_start, coalesce(ordered, 0)::DECIMAL(28, 2) AS booked_net,
       coalesce(arrived, 0)::DECIMAL(28, 2) AS delivered_net,
       coalesce(lost, 0)::DECIMAL(28, 2) AS never_delivered_net,
       (sum(booked_net - delivered_net) OVER (ORDER BY month_start))::DECIMAL(28, 2) AS balance
FROM booked FULL JOIN delivered USING (month_start)
