-- The five sales indicators over the whole warehouse fact.
SELECT sum(valor_bruto)::DECIMAL(28, 2) AS valor_bruto_total,
       sum(valor_desconto)::DECIMAL(28, 2) AS valor_desconto_total,
       sum(valor_liquido)::DECIMAL(28, 2) AS valor_liquido_total,
       sum(valor_frete)::DECIMAL(28, 2) AS custo_frete_total, avg(prazo_entrega_dias) AS prazo_medio_entrega
FROM fact_sales
