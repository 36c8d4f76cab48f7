-- The orders whose lines are multiplied by several headers or deliveries.
WITH counted AS (
    SELECT id_pedido, (SELECT count(*) FROM typed_orders o WHERE o.id_pedido = l.id_pedido) AS headers,
           (SELECT count(*) FROM typed_deliveries d WHERE d.id_pedido = l.id_pedido) AS deliveries, line_count,
           coalesce(lines_net, 0) AS net
    FROM line_totals l
)
SELECT * EXCLUDE (net), headers * greatest(deliveries, 1) AS copies, net::DECIMAL(28, 2) AS net_once,
       (net * (copies - 1))::DECIMAL(28, 2) AS net_excess
FROM counted
WHERE copies > 1
