-- The control totals of each order day in the last quarter of 2024.
SELECT data_pedido AS data, nome_dia, count(*) AS fact_rows, count(DISTINCT numero_pedido) AS orders,
       count(*) FILTER (data_entrega IS NULL) AS undelivered_rows,
       sum(valor_liquido)::DECIMAL(28, 2) AS valor_liquido, sum(valor_frete)::DECIMAL(28, 2) AS valor_frete,
       (sum(sum(valor_liquido)) OVER (ORDER BY data_pedido))::DECIMAL(28, 2) AS net_to_date
FROM fact_sales JOIN dim_calendar ON dim_calendar.data = data_pedido
WHERE ano = 2024 AND trimestre = 4
GROUP BY data_pedido, nome_dia
