-- For each group of several customer ids, the most common value of each attribute.
WITH votes AS (
    SELECT *, count(nome_cliente) OVER (PARTITION BY master_id, nome_cliente) AS names,
           count(sexo) OVER (PARTITION BY master_id, sexo) AS sexes,
           count(id_cidade) OVER (PARTITION BY master_id, id_cidade) AS cities
    FROM customer_duplicate_groups JOIN dim_customer USING (id_cliente)
    WHERE group_size > 1
)
SELECT master_id, group_size, first(v.nome_cliente ORDER BY names DESC, v.nome_cliente) AS nome_cliente,
       first(v.sexo ORDER BY sexes DESC, v.sexo) AS sexo, data_nascimento,
       first(v.id_cidade ORDER BY cities DESC, v.id_cidade) AS id_cidade
FROM votes v
GROUP BY ALL
