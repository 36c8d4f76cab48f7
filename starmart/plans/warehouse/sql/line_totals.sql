-- The totals of each order's typed lines.
SELECT id_pedido, count(*) AS line_count, count(valor_liquido) AS priced, sum(quantidade) AS units,
       sum(valor_liquido) AS lines_net
FROM typed_order_lines
GROUP BY ALL
