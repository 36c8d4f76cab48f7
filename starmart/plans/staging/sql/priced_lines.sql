-- The order lines that have readable order and product ids, with their three amounts.
WITH readable AS (
    SELECT read_id(l.id_pedido) AS id_pedido, read_id(l.id_produto) AS id_produto,
           read_count(l.quantidade) AS quantidade, read_money(l.preco_unitario) AS preco_unitario,
           read_rate(l.desconto) AS desconto
    FROM itens_pedidos l
), exact AS (
    SELECT *, preco_unitario::DECIMAL(38, 2) * quantidade AS gross, gross * coalesce(desconto, 0) AS taken_off
    FROM readable
    WHERE id_pedido IS NOT NULL AND id_produto IS NOT NULL
)
SELECT * EXCLUDE (gross, taken_off), try_cast(gross AS DECIMAL(18, 2)) AS valor_bruto,
       try_cast(round(taken_off, 2) AS DECIMAL(18, 2)) AS valor_desconto,
       try_cast(round(gross - taken_off, 2) AS DECIMAL(18, 2)) AS valor_liquido
FROM exact
