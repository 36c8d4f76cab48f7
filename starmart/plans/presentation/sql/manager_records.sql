-- Each manager's record in the first load (step 1) and in the later extracts (step 2).
WITH given AS (
    SELECT 2 AS step, extraido_em, id_recarga, chave AS id_gerente, nome AS nome_gerente
    FROM cadastros_recarga
    WHERE tabela = 'gerentes'
    UNION
    SELECT 1, NULL, NULL, * FROM gerentes
)
SELECT * FROM given
WHERE length(id_gerente) <= 10 AND (length(nome_gerente) > 100) IS NOT TRUE
QUALIFY count(*) OVER (PARTITION BY step, id_gerente ORDER BY extraido_em DESC, id_recarga DESC) = 1
