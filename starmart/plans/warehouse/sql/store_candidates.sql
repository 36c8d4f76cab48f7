-- The store rows that have a readable id and a known city, and whether their values fit the dimension.
SELECT read_id(s.id_loja) AS id_loja, trim(s.nome, ' ') AS nome_loja, read_id(s.id_cidade) AS id_cidade,
       trim(s.gerente, ' ') AS gerente,
       coalesce(length(nome_loja) <= 200, false) AND coalesce(length(trim(s.gerente, ' ')), 0) <= 200 AS fits
FROM lojas s
WHERE read_id(s.id_loja) IS NOT NULL AND read_id(s.id_cidade) IN (SELECT id_cidade FROM dim_city)
