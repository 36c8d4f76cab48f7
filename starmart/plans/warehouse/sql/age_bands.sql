-- The warehouse's age bands.
SELECT * FROM (
    VALUES (1, 'Até 17 anos', 0, 17), (2, '18 a 24 anos', 18, 24), (3, '25 a 34 anos', 25, 34),
           (4, '35 a 44 anos', 35, 44), (5, '45 a 54 anos', 45, 54), (6, '55 a 64 anos', 55, 64),
           (7, '65 anos ou mais', 65, NULL)
) bands(sk_faixa_etaria, descricao, idade_min, idade_max)
