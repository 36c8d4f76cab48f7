-- The carrier dimension, without its surrogate key.
SELECT upper(trim(transportadora, ' ')) AS nome_transportadora
FROM entregas
WHERE length(nome_transportadora) BETWEEN 1 AND 120
UNION
SELECT 'NÃO INFORMADO'
