-- Pairs of products that share at least five baskets.
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY id_produto) AS baskets FROM basket_members
)
SELECT a.id_produto AS product_a, b.id_produto AS product_b, count(*) AS pair_baskets, a.baskets AS baskets_a,
       b.baskets AS baskets_b, count(*) / a.baskets AS confidence,
       count(*) * (SELECT count(DISTINCT id_pedido) FROM basket_members) / (a.baskets * b.baskets) AS lift
FROM members a JOIN members b ON a.id_pedido = b.id_pedido AND a.id_produto < b.id_produto
GROUP BY a.id_produto, b.id_produto, a.baskets, b.baskets
HAVING count(*) >= 5
