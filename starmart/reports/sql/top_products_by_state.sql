-- The ten best-selling products per customer state and year.
WITH sold AS (
    SELECT uf, year(data_pedido)::INTEGER AS ano, id_produto, nome_produto,
           sum(valor_liquido)::DECIMAL(28, 2) AS net, sum(quantidade)::BIGINT AS units
    FROM fact_sales JOIN dim_city ON id_cidade = id_cidade_cliente JOIN dim_product USING (id_produto)
    GROUP BY ALL
)
SELECT uf, ano, (row_number() OVER (PARTITION BY uf, ano ORDER BY net DESC, id_produto))::INTEGER AS place,
       id_produto, nome_produto, net, units
FROM sold
QUALIFY place <= 10
