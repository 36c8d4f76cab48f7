-- The control totals of the presentation fact, per store and month.
SELECT id_loja, date_trunc('month', dt_venda)::DATE AS month, count(*) AS fact_rows, sum(quantidade)::BIGINT AS units,
       sum(valor_total)::DECIMAL(28, 2) AS valor_total, count(dt_entrega) AS delivered_rows
FROM fact_presentation
GROUP BY ALL
