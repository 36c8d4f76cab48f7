-- Each customer's record in the first load (step 1) and in the later extracts (step 2).
WITH given AS (
    SELECT 1 AS step, * FROM clientes UNION ALL BY NAME SELECT 2 AS step, * FROM clientes_recarga
), valid AS (
    SELECT DISTINCT * REPLACE (read_id(g.id_cliente) AS id_cliente)
    FROM given g
    WHERE (length(nome) > 100 OR length(sexo) > 1 OR length(id_cidade) > 50) IS NOT TRUE
)
SELECT * FROM valid
WHERE id_cliente IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY step, id_cliente ORDER BY extraido_em DESC, id_recarga DESC) = 1
