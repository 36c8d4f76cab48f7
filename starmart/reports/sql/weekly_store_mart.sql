-- Sales per week, store and category.
SELECT ano, semana_ano, id_loja, categoria, count(DISTINCT numero_pedido) AS order_count,
       sum(quantidade)::BIGINT AS units, sum(valor_bruto)::DECIMAL(28, 2) AS valor_bruto,
       sum(valor_desconto)::DECIMAL(28, 2) AS valor_desconto, sum(f.valor_liquido)::DECIMAL(28, 2) AS valor_liquido,
       sum(if(fim_de_semana, f.valor_liquido, 0))::DECIMAL(28, 2) AS weekend_net
FROM fact_sales f JOIN dim_calendar ON data = data_pedido JOIN dim_product USING (id_produto)
GROUP BY ALL
