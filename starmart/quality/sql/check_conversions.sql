-- The distinct values that do not read as their column's kind.
WITH counted AS (
    SELECT tabela, coluna, valor, count(*) AS row_count,
           CASE WHEN coluna LIKE 'id%' AND tabela <> 'gerentes' THEN 'id'
                WHEN coluna LIKE 'data%' THEN 'date'
                WHEN coluna IN ('preco_unitario', 'valor_total', 'custo_frete') THEN 'money'
                ELSE coluna END AS kind
    FROM feed_cells
    WHERE valor IS NOT NULL
    GROUP BY tabela, coluna, valor
)
SELECT tabela, coluna, valor,
       CASE WHEN trim(valor, ' ') = '' THEN 'blank'
            WHEN regexp_full_match(trim(valor, ' '), CASE WHEN kind IN ('id', 'quantidade') THEN '[+-]?\d+'
                                                          WHEN kind = 'date' THEN '\d\d?/\d\d?/\d{4}'
                                                          ELSE '[+-]?(\d+[.,]?\d*|[.,]\d+)' END)
            THEN 'out_of_range'
            ELSE 'malformed' END AS reason,
       row_count
FROM counted
WHERE CASE kind WHEN 'id' THEN read_id(valor) IS NULL
                WHEN 'quantidade' THEN read_count(valor) IS NULL
                WHEN 'money' THEN read_money(valor) IS NULL
                WHEN 'desconto' THEN read_rate(valor) IS NULL
                WHEN 'date' THEN read_date(valor) IS NULL END
