-- Each manager's quarterly sales by age bucket.
SELECT f.id_gerente, year(dt_venda)::INTEGER AS ano, quarter(dt_venda)::INTEGER AS trimestre, nome_gerente,
       count(DISTINCT id_loja) AS stores,
       coalesce(sum(f.valor_total) FILTER (id_fx_etaria = 0), 0)::DECIMAL(28, 2) AS age_unknown,
       coalesce(sum(f.valor_total) FILTER (id_fx_etaria = 1), 0)::DECIMAL(28, 2) AS age_to_18,
       coalesce(sum(f.valor_total) FILTER (id_fx_etaria = 2), 0)::DECIMAL(28, 2) AS age_19_30,
       coalesce(sum(f.valor_total) FILTER (id_fx_etaria = 3), 0)::DECIMAL(28, 2) AS age_31_50,
       coalesce(sum(f.valor_total) FILTER (id_fx_etaria = 4), 0)::DECIMAL(28, 2) AS age_over_50,
       coalesce(sum(f.valor_total), 0)::DECIMAL(28, 2) AS valor_total
FROM fact_presentation f LEFT JOIN manager_records m ON step = 1 AND m.id_gerente = f.id_gerente
GROUP BY ALL
