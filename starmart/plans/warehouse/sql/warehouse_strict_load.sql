-- Accepted rows and violations per table.
WITH city_rows AS (
    SELECT read_id(c.id_cidade) AS id,
           coalesce(length(trim(nome_cidade, ' ')) <= 120 AND length(trim(uf, ' ')) <= 2, false) AS fits
    FROM cidades c
    WHERE id IS NOT NULL
), customer_rows AS (
    SELECT id_cliente, count(*) AS given, count(*) FILTER (length(nome_cliente) <= 200) AS fitting
    FROM typed_customers
    GROUP BY ALL
), verdicts(tabela, accepted, bad_values, repeated_ids) AS (
    SELECT 'dim_cidade', (SELECT count(*) FROM dim_city) AS kept, count(*) FILTER (NOT fits),
           count(DISTINCT id) FILTER (fits) - (SELECT count(*) FROM dim_city)
    FROM city_rows
    UNION ALL
    SELECT 'dim_transporte', (SELECT count(*) FROM dim_carrier), count(*), 0
    FROM entregas
    WHERE length(trim(transportadora, ' ')) > 120
    UNION ALL
    SELECT 'dim_produto', (SELECT count(*) FROM dim_product), count(*) FILTER (NOT fits),
           count(DISTINCT id_produto) FILTER (fits) - (SELECT count(*) FROM dim_product)
    FROM product_candidates
    UNION ALL
    SELECT 'dim_loja', (SELECT count(*) FROM dim_store), count(*) FILTER (NOT fits),
           count(DISTINCT id_loja) FILTER (fits) - (SELECT count(*) FROM dim_store)
    FROM store_candidates
    UNION ALL
    SELECT 'dim_vendedor', (SELECT count(*) FROM dim_seller), count(*) FILTER (NOT fits),
           count(DISTINCT id_vendedor) FILTER (fits) - (SELECT count(*) FROM dim_seller)
    FROM seller_candidates
    UNION ALL
    SELECT 'dim_cliente', (SELECT count(*) FROM agreed_customers), coalesce(sum(given - fitting), 0)::BIGINT,
           count(*) FILTER (fitting > 1)
    FROM customer_rows
    UNION ALL
    SELECT 'fato_vendas', count(*) FILTER (fits), count(*) FILTER (NOT fits), 0 FROM fact_candidates
)
SELECT *, max(bad_values + repeated_ids) OVER () = 0 AS published FROM verdicts
