-- The product dimension after both loads.
SELECT id_produto, nome AS nome_produto, marca, categoria,
       ['kept', 'inserted', 'updated'][bit_or(step) OVER same_key] AS action
FROM product_records
WINDOW same_key AS (PARTITION BY id_produto)
QUALIFY step = max(step) OVER same_key
