-- Each order's total quantity.
SELECT id_pedido, sum(quantidade)::BIGINT AS order_quantity FROM priced_lines GROUP BY ALL
