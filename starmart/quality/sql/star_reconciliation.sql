-- Both facts per order month.
WITH w AS (
    SELECT date_trunc('month', data_pedido)::DATE AS month_start, count(*) AS n, sum(quantidade) AS units,
           sum(valor_bruto) AS gross
    FROM fact_sales
    GROUP BY ALL
), p AS (
    SELECT date_trunc('month', dt_venda)::DATE AS month_start, count(*) AS n, sum(quantidade) AS units,
           sum(valor_total) AS gross
    FROM fact_presentation
    GROUP BY ALL
)
SELECT month_start, coalesce(w.n, 0) AS warehouse_rows, coalesce(w.units, 0)::BIGINT AS warehouse_units,
       coalesce(w.gross, 0)::DECIMAL(28, 2) AS warehouse_gross, coalesce(p.n, 0) AS presentation_rows,
       coalesce(p.units, 0)::BIGINT AS presentation_units,
       coalesce(p.gross, 0)::DECIMAL(28, 2) AS presentation_gross,
       (warehouse_gross - presentation_gross)::DECIMAL(28, 2) AS gross_difference
FROM w FULL JOIN p USING (month_start)
