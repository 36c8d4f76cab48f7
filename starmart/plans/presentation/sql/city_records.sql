-- Each city's record in the first load (step 1) and in the later extracts (step 2).
WITH given AS (
    SELECT 2 AS step, extraido_em, id_recarga, chave AS id_cidade, nome AS nome_cidade, uf
    FROM cadastros_recarga
    WHERE tabela = 'cidades'
    UNION
    SELECT 1, NULL, NULL, * FROM cidades
)
SELECT * FROM given
WHERE length(id_cidade) <= 50 AND (length(nome_cidade) > 100 OR length(uf) > 2) IS NOT TRUE
QUALIFY count(*) OVER (PARTITION BY step, id_cidade ORDER BY extraido_em DESC, id_recarga DESC) = 1
