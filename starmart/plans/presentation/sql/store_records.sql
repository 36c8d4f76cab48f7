-- Each store's record in the first load (step 1) and in the later extracts (step 2).
WITH given AS (
    SELECT 2 AS step, extraido_em, id_recarga, read_id(chave) AS id_loja, nome, id_cidade, gerente
    FROM cadastros_recarga
    WHERE tabela = 'lojas'
    UNION
    SELECT 1, NULL, NULL, read_id(id_loja), nome, id_cidade, gerente FROM lojas
)
SELECT * FROM given
WHERE id_loja IS NOT NULL AND (length(nome) > 100 OR length(id_cidade) > 50) IS NOT TRUE
QUALIFY count(*) OVER (PARTITION BY step, id_loja ORDER BY extraido_em DESC, id_recarga DESC) = 1
