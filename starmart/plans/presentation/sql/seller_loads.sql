-- The sellers that each of the two loads writes, with their store's manager at that time.
WITH steps(load) AS (
    VALUES (1), (2)
), sellers AS (
    SELECT * FROM seller_records JOIN steps ON step <= load
    QUALIFY step = max(step) OVER (PARTITION BY load, id_vendedor)
), stores AS (
    SELECT load, id_loja, gerente FROM store_records JOIN steps ON step <= load
    QUALIFY step = max(step) OVER (PARTITION BY load, id_loja)
)
SELECT load AS step, id_vendedor, nome AS nome_vendedor, gerente AS id_gerente
FROM sellers LEFT JOIN stores USING (load, id_loja)
WHERE (length(gerente) > 10) IS NOT TRUE
