-- Each seller's record in the first load (step 1) and in the later extracts (step 2).
WITH given AS (
    SELECT 2 AS step, extraido_em, id_recarga, read_id(chave) AS id_vendedor, nome, id_loja AS store
    FROM cadastros_recarga
    WHERE tabela = 'vendedores'
    UNION
    SELECT 1, NULL, NULL, read_id(id_vendedor), nome, id_loja FROM vendedores
)
SELECT step, id_vendedor, nome, store, read_id(store) AS id_loja
FROM given
WHERE id_vendedor IS NOT NULL AND (store IS NULL OR id_loja IS NOT NULL) AND (length(nome) > 100) IS NOT TRUE
QUALIFY count(*) OVER (PARTITION BY step, id_vendedor ORDER BY extraido_em DESC, id_recarga DESC) = 1
