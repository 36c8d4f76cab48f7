-- The customer dimension at the end of 2024, on natural keys.
SELECT id_cliente, nome_cliente, sexo, data_nascimento, (2024 - year(data_nascimento))::INTEGER AS idade,
       (SELECT max(b.sk_faixa_etaria) FROM age_bands b WHERE idade_min <= 2024 - year(data_nascimento))
           AS sk_faixa_etaria,
       city.id_cidade
FROM agreed_customers c LEFT JOIN dim_city city ON city.id_cidade = c.id_cidade
