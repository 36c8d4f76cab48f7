-- The sales indicators per month, quarter, semester and year, and in total.
SELECT CASE grouping(ano, semestre, trimestre, mes) WHEN 0 THEN 'month' WHEN 1 THEN 'quarter'
            WHEN 3 THEN 'semester' WHEN 7 THEN 'year' ELSE 'total' END AS level,
       ano, semestre, trimestre, mes, count(*) AS fact_rows, sum(valor_bruto)::DECIMAL(28, 2) AS valor_bruto,
       sum(valor_desconto)::DECIMAL(28, 2) AS valor_desconto, sum(valor_liquido)::DECIMAL(28, 2) AS valor_liquido,
       sum(valor_frete)::DECIMAL(28, 2) AS valor_frete, avg(prazo_entrega_dias) AS prazo_medio_entrega
FROM fact_sales JOIN dim_calendar ON data = data_pedido
GROUP BY ROLLUP (ano, semestre, trimestre, mes)
