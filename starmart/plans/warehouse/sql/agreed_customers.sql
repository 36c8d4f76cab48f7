-- One row per customer whose valid rows agree, with the city id as the feed gives it.
SELECT * FROM (SELECT DISTINCT * FROM typed_customers WHERE length(nome_cliente) <= 200)
QUALIFY count(*) OVER (PARTITION BY id_cliente) = 1
