-- Each product's list prices as consecutive periods.
WITH observed(id_produto, preco_lista, valid_from) AS (
    SELECT read_id(chave) AS id, read_money(preco_unitario), extraido_em
    FROM cadastros_recarga
    WHERE tabela = 'produtos' AND id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, extraido_em ORDER BY id_recarga DESC) = 1
    UNION ALL
    SELECT id_produto, preco_lista, NULL FROM dim_product
), changes AS (
    SELECT * FROM observed
    WINDOW in_time AS (PARTITION BY id_produto ORDER BY valid_from NULLS FIRST)
    QUALIFY row_number() OVER in_time = 1 OR preco_lista IS DISTINCT FROM lag(preco_lista) OVER in_time
)
SELECT id_produto, (row_number() OVER in_time)::INTEGER AS version, preco_lista, valid_from,
       lead(valid_from) OVER in_time AS valid_to
FROM changes
WINDOW in_time AS (PARTITION BY id_produto ORDER BY valid_from NULLS FIRST)
