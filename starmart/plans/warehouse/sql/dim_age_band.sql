-- The age bands with the number of customers in each.
SELECT b.*, (SELECT count(*) FROM dim_customer c WHERE c.sk_faixa_etaria = b.sk_faixa_etaria) AS customers
FROM age_bands b
