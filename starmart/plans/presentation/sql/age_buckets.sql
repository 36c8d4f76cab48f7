-- The presentation star's age buckets, each with the lowest age that it takes.
SELECT * FROM (
    VALUES (0, 'não informada', NULL), (1, 'até 18 anos', -9999), (2, 'de 19 a 30 anos', 19),
           (3, 'de 31 a 50 anos', 31), (4, 'acima de 50 anos', 51)
) buckets(id_fx_etaria, faixa, youngest)
