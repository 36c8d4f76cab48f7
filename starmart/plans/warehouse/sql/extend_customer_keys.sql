-- The customer dimension after the later extracts, without its surrogate keys.
WITH latest AS (
    SELECT read_id(e.id_cliente) AS id, upper(trim(e.nome, ' ')) AS nome_cliente,
           read_date(e.data_nascimento) AS born, nullif(regexp_extract(upper(e.sexo), '^ *([MF]) *$', 1), '') AS sex,
           read_id(e.id_cidade) AS city
    FROM clientes_recarga e
    WHERE id IS NOT NULL AND length(nome_cliente) <= 200
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY extraido_em DESC, id_recarga DESC) = 1
), merged AS (
    SELECT * FROM latest
    UNION ALL
    SELECT * FROM agreed_customers WHERE id_cliente NOT IN (SELECT id FROM latest)
)
SELECT id AS id_cliente, id NOT IN (SELECT a.id_cliente FROM agreed_customers a) AS is_new, nome_cliente,
       sex AS sexo, born AS data_nascimento, (2024 - year(born))::INTEGER AS idade,
       (SELECT max(b.sk_faixa_etaria) FROM age_bands b WHERE idade_min <= 2024 - year(born)) AS sk_faixa_etaria,
       id_cidade
FROM merged LEFT JOIN dim_city ON id_cidade = city
