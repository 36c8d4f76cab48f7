-- Deliveries, freight and lead times per carrier and quarter.
WITH quarters AS (
    SELECT coalesce(nullif(t.transportadora, ''), 'NÃO INFORMADO') AS carrier, year(data_entrega)::INTEGER AS ano,
           quarter(data_entrega)::INTEGER AS trimestre, count(*) AS deliveries,
           count(*) FILTER (days < 0) AS before_order, coalesce(sum(custo_frete), 0)::DECIMAL(28, 2) AS freight,
           list(days ORDER BY days) FILTER (days >= 0) AS waits
    FROM timed_deliveries t
    GROUP BY ALL
)
SELECT carrier AS transportadora, * EXCLUDE (carrier, waits), list_avg(waits) AS mean_days,
       waits[(len(waits) + 1) // 2] AS median_days, waits[(9 * len(waits) + 9) // 10] AS p90_days
FROM quarters
