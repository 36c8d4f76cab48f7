-- The load log of the received transaction files.
SELECT id_remessa, arquivo, recebido_em, count(*) FILTER (status = 'ok') AS staged_lines,
       count(*) FILTER (status <> 'ok') AS rejected_lines
FROM (SELECT DISTINCT id_remessa, arquivo, recebido_em FROM remessas)
LEFT JOIN stage_file_drops USING (id_remessa, arquivo)
WHERE arquivo IN ('pedidos.csv', 'itens_pedidos.csv', 'entregas.csv')
GROUP BY ALL
