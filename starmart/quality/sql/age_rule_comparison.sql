-- Customers per warehouse band and presentation bucket on two dates.
WITH aged AS (
    SELECT unnest([DATE '2023-02-28', DATE '2024-06-30']) AS as_of, data_nascimento AS born FROM agreed_customers
), both_ages AS (
    SELECT as_of, year(as_of) - year(born) AS reached,
           reached - (born + to_years(reached::INTEGER) > as_of)::INTEGER AS completed
    FROM aged
), grouped AS (
    SELECT *, (SELECT max(b.sk_faixa_etaria) FROM age_bands b WHERE idade_min <= completed) AS sk_faixa_etaria,
           (SELECT coalesce(max(b.id_fx_etaria), 0) FROM age_buckets b WHERE youngest <= reached) AS id_fx_etaria
    FROM both_ages
)
SELECT as_of, sk_faixa_etaria, id_fx_etaria, count(*) AS customers,
       count(*) FILTER (reached <> completed) AS ages_differ
FROM grouped
GROUP BY ALL
