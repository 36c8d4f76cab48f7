-- The store dimension, on natural keys.
SELECT * FROM (SELECT DISTINCT * EXCLUDE (fits) FROM store_candidates WHERE fits)
QUALIFY count(*) OVER (PARTITION BY id_loja) = 1
