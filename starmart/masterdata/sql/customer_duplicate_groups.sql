-- Each customer with the lowest id that a chain of matches reaches.
WITH RECURSIVE links AS (
    SELECT id_a, id_b FROM customer_duplicate_pairs UNION ALL SELECT id_b, id_a FROM customer_duplicate_pairs
), reach(id_cliente, other) AS (
    SELECT id_cliente, id_cliente FROM dim_customer
    UNION
    SELECT id_cliente, id_b FROM reach JOIN links ON id_a = other
)
SELECT id_cliente, min(other) AS master_id, count(*) AS group_size FROM reach GROUP BY ALL
