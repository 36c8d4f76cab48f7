-- Every readable count, money and rate of the feeds. The numeric profile estimates from these.
SELECT tabela, coluna,
       CASE WHEN coluna = 'quantidade' THEN read_count(valor)::DECIMAL(20, 4)
            WHEN coluna = 'desconto' THEN read_rate(valor)
            WHEN coluna IN ('preco_unitario', 'valor_total', 'custo_frete') THEN read_money(valor) END AS number
FROM feed_cells
WHERE number IS NOT NULL
