-- Each current customer's city, and their age bucket in 2024.
WITH newest AS (
    SELECT *, 2024 - year(read_date(data_nascimento)) AS age
    FROM customer_records SEMI JOIN first_load USING (step)
    QUALIFY step = max(step) OVER (PARTITION BY id_cliente)
)
SELECT id_cliente, id_cidade, (SELECT coalesce(max(id_fx_etaria), 0) FROM age_buckets WHERE youngest <= age) AS bucket
FROM newest
