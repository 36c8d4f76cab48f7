-- Every value that each fallible foreign key of the fact may take, as text.
WITH loaded(step, coluna, valor) AS (
    SELECT step, 'id_cliente', id_cliente::VARCHAR FROM customer_records
    UNION ALL SELECT step, unnest(['id_cidade_cli', 'id_cidade_loja']), id_cidade FROM city_records
    UNION ALL SELECT step, 'id_produto', id_produto::VARCHAR FROM product_records
    UNION ALL SELECT step, 'id_vendedor', id_vendedor::VARCHAR FROM seller_loads
    UNION ALL SELECT step, 'id_loja', id_loja::VARCHAR FROM store_records
    UNION ALL SELECT step, 'id_gerente', id_gerente FROM manager_records
    UNION ALL SELECT step, 'id_transporte', id_transportadora::VARCHAR FROM carrier_records
)
SELECT DISTINCT coluna, valor FROM loaded SEMI JOIN first_load USING (step)
