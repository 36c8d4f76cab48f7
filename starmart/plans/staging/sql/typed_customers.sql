-- The customer rows that have a readable id.
SELECT read_id(c.id_cliente) AS id_cliente, upper(trim(c.nome, ' ')) AS nome_cliente,
       read_date(c.data_nascimento) AS data_nascimento,
       nullif(regexp_extract(upper(c.sexo), '^ *([MF]) *$', 1), '') AS sexo, read_id(c.id_cidade) AS id_cidade
FROM clientes c
WHERE read_id(c.id_cliente) IS NOT NULL
