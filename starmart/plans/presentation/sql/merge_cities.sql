-- The city dimension after both loads.
SELECT id_cidade, nome_cidade, uf, ['kept', 'inserted', 'updated'][bit_or(step) OVER same_key] AS action
FROM city_records
WINDOW same_key AS (PARTITION BY id_cidade)
QUALIFY step = max(step) OVER same_key
