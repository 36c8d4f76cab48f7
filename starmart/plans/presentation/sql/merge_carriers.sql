-- The carrier dimension after both loads.
SELECT id_transportadora, nome_transportadora,
       ['kept', 'inserted', 'updated'][bit_or(step) OVER same_key] AS action
FROM carrier_records
WINDOW same_key AS (PARTITION BY id_transportadora)
QUALIFY step = max(step) OVER same_key
