-- Each carrier number's most used name in the feed (step 1) and in the received files (step 2).
WITH spellings AS (
    SELECT step, transportadora AS name, left(transportadora, 3) AS prefix, count(*) AS uses
    FROM (SELECT 1 AS step, * FROM entregas UNION ALL SELECT 2, * FROM received_deliveries)
    GROUP BY ALL
)
SELECT step, read_count(prefix) AS id_transportadora, name AS nome_transportadora
FROM spellings
WHERE id_transportadora IS NOT NULL AND length(name) <= 120
QUALIFY row_number() OVER (PARTITION BY step, id_transportadora ORDER BY uses DESC, name) = 1
