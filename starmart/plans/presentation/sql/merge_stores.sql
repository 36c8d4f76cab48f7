-- The store dimension after both loads.
SELECT id_loja, nome AS nome_loja, id_cidade,
       ['kept', 'inserted', 'updated'][bit_or(step) OVER same_key] AS action
FROM store_records
WINDOW same_key AS (PARTITION BY id_loja)
QUALIFY step = max(step) OVER same_key
