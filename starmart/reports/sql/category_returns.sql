-- Units sold and returned per category and quarter.
WITH quarters AS (
    SELECT coalesce(nullif(upper(categoria), ''), 'NÃO INFORMADO') AS category, year(data_pedido)::INTEGER AS ano,
           quarter(data_pedido)::INTEGER AS trimestre, sum(if(quantidade > 0, quantidade, 0))::BIGINT AS units_sold,
           -sum(if(quantidade < 0, quantidade, 0))::BIGINT AS units_returned,
           -sum(if(quantidade < 0, valor_liquido, 0))::DECIMAL(28, 2) AS refunded
    FROM fact_sales JOIN dim_product USING (id_produto)
    GROUP BY ALL
)
SELECT *, units_returned / nullif(units_sold, 0) AS return_rate FROM quarters
