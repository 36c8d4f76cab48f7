-- Each customer's latest record, with the extract that it came from.
SELECT id_cliente, nome, sexo, id_cidade AS id_cidade_cli, extraido_em, id_recarga
FROM customer_records
QUALIFY step = max(step) OVER (PARTITION BY id_cliente)
