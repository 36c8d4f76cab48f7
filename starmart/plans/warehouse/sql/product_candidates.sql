-- The product rows that have a readable id, and whether their values fit the dimension.
SELECT read_id(p.id_produto) AS id_produto, trim(p.nome, ' ') AS nome_produto,
       trim(p.categoria, ' ') AS categoria, upper(trim(p.marca, ' ')) AS marca,
       read_money(p.preco_unitario) AS preco_lista,
       coalesce(length(nome_produto) <= 200, false)
           AND coalesce(greatest(length(trim(p.categoria, ' ')), length(trim(p.marca, ' '))), 0) <= 100 AS fits
FROM produtos p
WHERE read_id(p.id_produto) IS NOT NULL
