-- One row per order, with the totals of its lines and of its distinct deliveries.
SELECT o.*, coalesce(line_count, 0) AS line_count, coalesce(units, 0)::BIGINT AS units,
       coalesce(lines_net, 0)::DECIMAL(28, 2) AS lines_net, count(d.id_pedido) AS deliveries,
       coalesce(sum(custo_frete), 0)::DECIMAL(28, 2) AS freight, min(data_entrega) AS first_delivery,
       max(data_entrega) AS last_delivery, max(data_entrega - data_pedido)::INTEGER AS lead_days
FROM dedupe_orders o
LEFT JOIN line_totals USING (id_pedido)
LEFT JOIN (SELECT DISTINCT * FROM typed_deliveries) d ON d.id_pedido = o.id_pedido
GROUP BY ALL
