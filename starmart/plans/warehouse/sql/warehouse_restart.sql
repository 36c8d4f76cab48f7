-- Control totals of the warehouse fact per order month.
SELECT year(data_pedido)::INTEGER AS ano, month(data_pedido)::INTEGER AS mes, count(*) AS fact_rows,
       count(DISTINCT id_cliente) AS customers, count(DISTINCT id_produto) AS products,
       sum(valor_liquido)::DECIMAL(28, 2) AS valor_liquido, sum(valor_frete)::DECIMAL(28, 2) AS valor_frete
FROM fact_sales
GROUP BY ALL
