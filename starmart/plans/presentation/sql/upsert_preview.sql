-- What the later extracts do to each column of the records that the first load has.
WITH listed(tabela, colunas) AS (
    VALUES ('clientes', ['nome', 'data_nascimento', 'sexo', 'id_cidade']), ('cidades', ['nome_cidade', 'uf']),
           ('gerentes', ['nome_gerente']), ('lojas', ['nome', 'id_cidade', 'gerente']),
           ('vendedores', ['nome', 'id_loja']), ('produtos', ['nome', 'categoria', 'marca', 'preco_unitario'])
), records(tabela, step, id, texts) AS (
    SELECT 'clientes', step, id_cliente::VARCHAR, [nome, data_nascimento, sexo, id_cidade] FROM customer_records
    UNION ALL SELECT 'cidades', step, id_cidade, [nome_cidade, uf] FROM city_records
    UNION ALL SELECT 'gerentes', step, id_gerente, [nome_gerente] FROM manager_records
    UNION ALL SELECT 'lojas', step, id_loja::VARCHAR, [nome, id_cidade, gerente] FROM store_records
    UNION ALL SELECT 'vendedores', step, id_vendedor::VARCHAR, [nome, store] FROM seller_records
    UNION ALL
    SELECT 'produtos', step, id_produto::VARCHAR, [nome, categoria, marca, preco_unitario] FROM product_records
), compared AS (
    SELECT tabela, unnest(colunas) AS coluna, unnest(earlier.texts) AS was, unnest(later.texts) AS becomes, id
    FROM listed LEFT JOIN (
        (FROM records WHERE step = 1) earlier JOIN (FROM records WHERE step = 2) later USING (tabela, id)
    ) USING (tabela)
)
SELECT tabela, coluna, count(id) FILTER (was IS NOT DISTINCT FROM becomes) AS unchanged,
       count(id) FILTER (was <> becomes) AS changed, count(becomes) FILTER (was IS NULL) AS filled,
       count(was) FILTER (becomes IS NULL) AS lost
FROM compared
GROUP BY ALL
