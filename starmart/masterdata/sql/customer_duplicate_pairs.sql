-- Customers of one birth date whose names are equal, or one code point apart within one city.
WITH people AS (
    SELECT id_cliente AS id, nome_cliente AS name, data_nascimento, id_cidade FROM dim_customer WHERE name <> ''
)
SELECT a.id AS id_a, b.id AS id_b, if(a.name = b.name, 'same_name', 'one_edit') AS rule
FROM people a JOIN people b ON a.data_nascimento = b.data_nascimento AND a.id < b.id
WHERE a.name = b.name OR (a.id_cidade = b.id_cidade AND list_bool_or([
    a.name[:i] = b.name[:i]
        AND (a.name[i + 2:] IN (b.name[i + 1:], b.name[i + 2:]) OR a.name[i + 1:] = b.name[i + 2:])
    FOR i IN range(length(a.name) + 1)
]))
