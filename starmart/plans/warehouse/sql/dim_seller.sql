-- The seller dimension, on natural keys.
SELECT * FROM (SELECT DISTINCT * EXCLUDE (fits) FROM seller_candidates WHERE fits)
QUALIFY count(*) OVER (PARTITION BY id_vendedor) = 1
