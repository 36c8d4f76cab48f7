-- The candidate rows whose values are all readable and whose keys are all known.
WITH known AS (
    SELECT coluna || ' ' || valor AS entry FROM presentation_keys
)
SELECT * EXCLUDE (unreadable)
FROM presentation_candidates
WHERE NOT unreadable AND dt_venda IS NOT NULL
  AND 'id_cliente ' || id_cliente IN (SELECT entry FROM known)
  AND 'id_produto ' || id_produto IN (SELECT entry FROM known)
  AND (id_cidade_cli IS NULL OR 'id_cidade_cli ' || id_cidade_cli IN (SELECT entry FROM known))
  AND (id_vendedor IS NULL OR 'id_vendedor ' || id_vendedor IN (SELECT entry FROM known))
  AND (id_loja IS NULL OR 'id_loja ' || id_loja IN (SELECT entry FROM known))
  AND (id_cidade_loja IS NULL OR 'id_cidade_loja ' || id_cidade_loja IN (SELECT entry FROM known))
  AND (id_gerente IS NULL OR 'id_gerente ' || id_gerente IN (SELECT entry FROM known))
  AND (id_transporte IS NULL OR 'id_transporte ' || id_transporte IN (SELECT entry FROM known))
