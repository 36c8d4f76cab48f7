-- The sizes of the main tables after the first load.
SELECT (SELECT count(*) FROM customer_records WHERE step = 1) AS qt_clientes,
       (SELECT count(*) FROM product_records WHERE step = 1) AS qt_produtos,
       (SELECT count(*) FROM store_records WHERE step = 1) AS qt_lojas,
       (SELECT count(*) FROM city_records WHERE step = 1) AS qt_cidades,
       (SELECT count(*) FROM fact_presentation) AS qt_vendas
