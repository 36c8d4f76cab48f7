-- The city dimension, without its surrogate key.
WITH valid AS (
    SELECT DISTINCT read_id(c.id_cidade) AS id, upper(trim(nome_cidade, ' ')) AS name,
           upper(trim(uf, ' ')) AS state
    FROM cidades c
    WHERE id IS NOT NULL AND length(name) <= 120 AND length(state) <= 2
)
SELECT id AS id_cidade, name AS nome_cidade, state AS uf, coalesce(regiao, 'Não informado') AS regiao
FROM valid LEFT JOIN state_regions ON list_contains(states, state)
QUALIFY count(*) OVER (PARTITION BY id) = 1
