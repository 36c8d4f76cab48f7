-- Buyers, orders, units and net by region, age band and sex, with all subtotals.
WITH labelled AS (
    SELECT f.*, coalesce(regiao, 'Não informado') AS region, coalesce(descricao, 'Não informado') AS band,
           coalesce(sexo, 'Não informado') AS sex
    FROM fact_sales f
    JOIN agreed_customers USING (id_cliente)
    LEFT JOIN dim_city city ON city.id_cidade = id_cidade_cliente
    LEFT JOIN age_bands USING (sk_faixa_etaria)
)
SELECT coalesce(region, 'ALL') AS regiao, coalesce(band, 'ALL') AS faixa_etaria, coalesce(sex, 'ALL') AS sexo,
       count(DISTINCT id_cliente) AS customers, count(DISTINCT numero_pedido) AS order_count,
       sum(quantidade)::BIGINT AS units, sum(valor_liquido)::DECIMAL(28, 2) AS valor_liquido
FROM labelled
GROUP BY CUBE (region, band, sex)
HAVING count(*) > 0
