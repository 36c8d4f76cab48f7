-- The customers and sales that move from each usual age band to each wider one.
WITH sold AS (
    SELECT id_cliente, count(*) AS sales, sum(valor_liquido) AS net FROM fact_sales GROUP BY 1
)
SELECT descricao AS faixa_before,
       CASE WHEN idade BETWEEN 0 AND 18 THEN 'até 18 anos' WHEN idade BETWEEN 19 AND 30 THEN 'de 19 a 30 anos'
            WHEN idade BETWEEN 31 AND 50 THEN 'de 31 a 50 anos' WHEN idade >= 65 THEN '65 anos ou mais'
       END AS faixa_after,
       count(*) AS customers, coalesce(sum(sales), 0)::BIGINT AS fact_rows,
       coalesce(sum(net), 0)::DECIMAL(28, 2) AS valor_liquido
FROM dim_customer LEFT JOIN age_bands USING (sk_faixa_etaria) LEFT JOIN sold USING (id_cliente)
GROUP BY 1, 2
