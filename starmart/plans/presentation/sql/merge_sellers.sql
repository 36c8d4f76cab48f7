-- The seller dimension after both loads.
SELECT id_vendedor, nome_vendedor, id_gerente,
       ['kept', 'inserted', 'updated'][bit_or(step) OVER same_key] AS action
FROM seller_loads
WINDOW same_key AS (PARTITION BY id_vendedor)
QUALIFY step = max(step) OVER same_key
