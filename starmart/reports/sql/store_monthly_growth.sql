-- Each store's monthly net against earlier months.
WITH months AS (
    SELECT id_loja, date_trunc('month', data_pedido)::DATE AS month_start, sum(valor_liquido)::DECIMAL(28, 2) AS net
    FROM fact_sales
    WHERE id_loja IS NOT NULL
    GROUP BY ALL
)
SELECT m.*, last_month.net AS previous_month_net, last_year.net AS previous_year_net,
       (sum(m.net) OVER (PARTITION BY m.id_loja, year(m.month_start) ORDER BY m.month_start))::DECIMAL(28, 2)
           AS year_to_date_net,
       CASE WHEN last_year.net > 0 THEN (m.net - last_year.net)::DOUBLE / last_year.net::DOUBLE END AS yearly_growth
FROM months m
LEFT JOIN months last_month
  ON last_month.id_loja = m.id_loja AND last_month.month_start = m.month_start - INTERVAL 1 MONTH
LEFT JOIN months last_year
  ON last_year.id_loja = m.id_loja AND last_year.month_start = m.month_start - INTERVAL 1 YEAR
