-- Each customer's home cities as consecutive periods.
WITH observed(id_cliente, id_cidade, valid_from) AS (
    SELECT read_id(id_cliente) AS id, read_id(id_cidade), extraido_em
    FROM clientes_recarga
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, extraido_em ORDER BY id_recarga DESC) = 1
    UNION ALL
    SELECT id_cliente, id_cidade, NULL FROM agreed_customers
), changes AS (
    SELECT * FROM observed
    WINDOW in_time AS (PARTITION BY id_cliente ORDER BY valid_from NULLS FIRST)
    QUALIFY row_number() OVER in_time = 1 OR id_cidade IS DISTINCT FROM lag(id_cidade) OVER in_time
)
SELECT id_cliente, (row_number() OVER in_time)::INTEGER AS version, id_cidade, valid_from,
       lead(valid_from) OVER in_time AS valid_to
FROM changes
WINDOW in_time AS (PARTITION BY id_cliente ORDER BY valid_from NULLS FIRST)
