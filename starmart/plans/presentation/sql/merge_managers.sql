-- The manager dimension after both loads.
SELECT id_gerente, nome_gerente, ['kept', 'inserted', 'updated'][bit_or(step) OVER same_key] AS action
FROM manager_records
WINDOW same_key AS (PARTITION BY id_gerente)
QUALIFY step = max(step) OVER same_key
