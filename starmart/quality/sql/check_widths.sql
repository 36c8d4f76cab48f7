-- The text values that are too long for their column in either star.
WITH limits(tabela, coluna, warehouse, presentation) AS (
    VALUES ('clientes', 'nome', 200, 100), ('clientes', 'sexo', NULL, 1), ('clientes', 'id_cidade', NULL, 50),
           ('cidades', 'id_cidade', NULL, 50), ('cidades', 'nome_cidade', 120, 100), ('cidades', 'uf', 2, 2),
           ('produtos', 'nome', 200, 150), ('produtos', 'categoria', 100, 100), ('produtos', 'marca', 100, 60),
           ('lojas', 'nome', 200, 100), ('lojas', 'id_cidade', NULL, 50), ('lojas', 'gerente', 200, 10),
           ('vendedores', 'nome', 200, 100), ('entregas', 'transportadora', 120, 120),
           ('gerentes', 'id_gerente', NULL, 10), ('gerentes', 'nome_gerente', NULL, 100)
), measured AS (
    SELECT star, tabela, coluna, width, length(if(star = 'warehouse', trim(valor, ' '), valor)) AS n
    FROM (FROM limits UNPIVOT (width FOR star IN (warehouse, presentation)))
    LEFT JOIN feed_cells USING (tabela, coluna)
)
SELECT star, tabela, coluna, width, count(*) FILTER (n > width) AS too_long, max(n)::INTEGER AS longest
FROM measured
GROUP BY ALL
