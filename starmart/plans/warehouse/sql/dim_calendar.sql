-- The calendar of the order and delivery dates that occur.
WITH days AS (
    SELECT read_date(data_pedido) AS data FROM pedidos UNION SELECT read_date(data_entrega) FROM entregas
)
SELECT (row_number() OVER (ORDER BY data))::INTEGER AS sk_data, data, year(data)::INTEGER AS ano,
       ((quarter(data) + 1) // 2)::INTEGER AS semestre, quarter(data)::INTEGER AS trimestre,
       month(data)::INTEGER AS mes,
       ['Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho', 'Julho', 'Agosto', 'Setembro', 'Outubro',
        'Novembro', 'Dezembro'][mes] AS nome_mes,
       day(data)::INTEGER AS dia, (dayofweek(data) + 1)::INTEGER AS dia_semana,
       ['Domingo', 'Segunda-feira', 'Terça-feira', 'Quarta-feira', 'Quinta-feira', 'Sexta-feira',
        'Sábado'][dia_semana] AS nome_dia,
       strftime(data, '%U')::INTEGER + (dayofweek(date_trunc('year', data)) <> 0)::INTEGER AS semana_ano,
       isodow(data) > 5 AS fim_de_semana
FROM days
WHERE data IS NOT NULL
