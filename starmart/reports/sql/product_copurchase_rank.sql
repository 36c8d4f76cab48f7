-- Weighted PageRank over the frequent pairs, after twenty iterations.
WITH RECURSIVE links AS (
    SELECT *, weight / sum(weight) OVER (PARTITION BY source) AS share FROM (
        SELECT product_a AS source, product_b AS target, pair_baskets AS weight FROM basket_pairs
        UNION ALL
        SELECT product_b, product_a, pair_baskets FROM basket_pairs
    )
), scores(iteration, id_produto, neighbors, even, score) AS (
    SELECT 0, source, count(*), 1 / count(*) OVER (), 1 / count(*) OVER () FROM links GROUP BY source
    UNION ALL
    SELECT iteration + 1, target, count(*), even, 0.15 * even + 0.85 * sum(score * share)
    FROM scores JOIN links ON source = id_produto
    WHERE iteration < 20
    GROUP BY iteration, target, even
)
SELECT id_produto, neighbors, score FROM scores WHERE iteration = 20
