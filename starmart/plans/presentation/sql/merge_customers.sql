-- The customer dimension after both loads.
SELECT id_cliente, nome, sexo, id_cidade AS id_cidade_cli,
       ['kept', 'inserted', 'updated'][bit_or(step) OVER same_key] AS action
FROM customer_records
WINDOW same_key AS (PARTITION BY id_cliente)
QUALIFY step = max(step) OVER same_key
