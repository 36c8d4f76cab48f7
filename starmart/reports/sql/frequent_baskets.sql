-- The product sets that at least a thousandth of all baskets, and five, hold.
WITH RECURSIVE everything AS (
    SELECT count(DISTINCT id_pedido) AS n, greatest(5, ceil(n / 1000)) AS needed FROM basket_members
), held(id_pedido, items, baskets) AS (
    SELECT id_pedido, [id_produto], count(*) OVER (PARTITION BY id_produto) AS holders
    FROM basket_members
    QUALIFY holders >= (SELECT needed FROM everything)
    UNION ALL
    SELECT id_pedido, list_append(items, id_produto), count(*) OVER (PARTITION BY items, id_produto) AS holders
    FROM held JOIN basket_members USING (id_pedido)
    WHERE id_produto > items[-1]
    QUALIFY holders >= (SELECT needed FROM everything)
)
SELECT DISTINCT array_to_string(items, ',') AS products, len(items)::INTEGER AS set_size, baskets,
       baskets / (SELECT n FROM everything) AS support
FROM held
WHERE len(items) > 1
