-- The product dimension, without its surrogate key.
SELECT * FROM (SELECT DISTINCT * EXCLUDE (fits) FROM product_candidates WHERE fits)
QUALIFY count(*) OVER (PARTITION BY id_produto) = 1
