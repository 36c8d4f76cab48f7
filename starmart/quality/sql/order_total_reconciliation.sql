-- The orders whose header total their lines do not confirm.
SELECT id_pedido, valor_total, coalesce(l.line_count, 0) AS line_count, l.lines_net::DECIMAL(28, 2) AS lines_net,
       (valor_total - l.lines_net)::DECIMAL(28, 2) AS difference,
       CASE WHEN l.line_count IS NULL THEN 'no_lines'
            WHEN valor_total IS NULL THEN 'no_total'
            WHEN priced <> l.line_count THEN 'bad_line'
            WHEN difference > 0 THEN 'header_higher'
            WHEN difference < 0 THEN 'header_lower' END AS status
FROM dedupe_orders LEFT JOIN line_totals l USING (id_pedido)
WHERE status IS NOT NULL
