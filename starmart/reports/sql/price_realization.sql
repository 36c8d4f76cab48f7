-- The share of the list value that each category and brand keeps.
WITH totals AS (
    SELECT year(data_pedido)::INTEGER AS ano, categoria, marca, count(*) AS fact_rows,
           count(*) FILTER (f.valor_desconto > 0) AS discounted_rows,
           sum(preco_lista::DECIMAL(38, 2) * quantidade) AS list_value,
           sum(valor_bruto)::DECIMAL(28, 2) AS valor_bruto, sum(valor_desconto)::DECIMAL(28, 2) AS valor_desconto,
           sum(valor_liquido)::DECIMAL(28, 2) AS valor_liquido
    FROM fact_sales f JOIN dim_product USING (id_produto)
    WHERE quantidade > 0 AND preco_lista > 0
    GROUP BY ALL
)
SELECT *, valor_liquido::DOUBLE / list_value::DOUBLE AS realization FROM totals
