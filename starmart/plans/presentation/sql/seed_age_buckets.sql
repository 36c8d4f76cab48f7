-- The age buckets with the number of customers in each.
SELECT id_fx_etaria, faixa, (SELECT count(*) FROM current_buyers WHERE bucket = id_fx_etaria) AS customers
FROM age_buckets
