-- Every data line of the received transaction files, with its fields or the reason it has none.
WITH files AS (
    SELECT DISTINCT id_remessa, arquivo, string_split(conteudo, chr(10)) AS lines
    FROM remessas
    WHERE arquivo IN ('pedidos.csv', 'itens_pedidos.csv', 'entregas.csv')
), numbered AS (
    SELECT id_remessa, arquivo, generate_subscripts(lines, 1)::INTEGER AS line_no, unnest(lines) AS ended
    FROM files
), cut AS (
    SELECT *, CASE WHEN ends_with(ended, chr(13)) THEN left(ended, -1) ELSE ended END AS line,
           string_split(line, ';') AS f
    FROM numbered
), judged AS (
    SELECT *, CASE
        WHEN len(f) <> 5 THEN 'field_count'
        WHEN greatest(length(f[1]), length(f[2]), length(f[3])) > 20 OR length(f[5]) > 50
          OR length(f[4]) > CASE arquivo WHEN 'pedidos.csv' THEN 20 WHEN 'entregas.csv' THEN 200 ELSE 50 END
        THEN 'too_long'
        ELSE 'ok' END AS status
    FROM cut
    WHERE line_no > 1 AND line <> ''
)
SELECT id_remessa, line_no, arquivo, status,
       CASE WHEN status = 'ok' THEN nullif(f[1], '') END AS c1,
       CASE WHEN status = 'ok' THEN nullif(f[2], '') END AS c2,
       CASE WHEN status = 'ok' THEN nullif(f[3], '') END AS c3,
       CASE WHEN status = 'ok' THEN nullif(f[4], '') END AS c4,
       CASE WHEN status = 'ok' THEN nullif(f[5], '') END AS c5,
       CASE WHEN status <> 'ok' THEN line END AS bad_line
FROM judged
