-- The seller rows that have a readable id and a known store, and whether their name fits the dimension.
WITH readable AS (
    SELECT read_id(s.id_vendedor) AS id_vendedor, coalesce(trim(s.nome, ' '), '') AS name,
           read_id(s.id_loja) AS id_loja
    FROM vendedores s
)
SELECT id_vendedor, upper(name[:1]) || lower(name[2:]) AS nome_vendedor, id_loja, length(name) <= 200 AS fits
FROM readable
WHERE id_vendedor IS NOT NULL AND id_loja IN (SELECT id_loja FROM dim_store)
