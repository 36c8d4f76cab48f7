-- Received headers and deliveries by the days between their date and their arrival.
WITH dated AS (
    SELECT arquivo, make_timestamp(epoch_us(recebido_em))::DATE AS came, if(arquivo = 'pedidos.csv', c4, c3) AS text
    FROM stage_file_drops JOIN (SELECT DISTINCT id_remessa, recebido_em FROM remessas) USING (id_remessa)
    WHERE arquivo <> 'itens_pedidos.csv'
), lags AS (
    SELECT arquivo, (came - read_date(text))::INTEGER AS days FROM dated WHERE days IS NOT NULL
)
SELECT DISTINCT arquivo, days, count(*) OVER (PARTITION BY arquivo, days) AS line_count,
       cume_dist() OVER (PARTITION BY arquivo ORDER BY days) AS complete
FROM lags
