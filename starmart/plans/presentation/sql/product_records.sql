-- Each product's record in the first load (step 1) and in the later extracts (step 2).
WITH given AS (
    SELECT 2 AS step, extraido_em, id_recarga, read_id(chave) AS id_produto, nome, categoria, marca, preco_unitario
    FROM cadastros_recarga
    WHERE tabela = 'produtos'
    UNION
    SELECT 1, NULL, NULL, read_id(id_produto), nome, categoria, marca, preco_unitario FROM produtos
)
SELECT * FROM given
WHERE id_produto IS NOT NULL
  AND (length(nome) > 150 OR length(marca) > 60 OR length(categoria) > 100) IS NOT TRUE
QUALIFY count(*) OVER (PARTITION BY step, id_produto ORDER BY extraido_em DESC, id_recarga DESC) = 1
