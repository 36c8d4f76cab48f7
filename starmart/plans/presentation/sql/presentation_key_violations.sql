-- The key values that their dimension lacks, with the candidate rows that hold each.
WITH used AS (
    UNPIVOT (
        SELECT COLUMNS('id_(cliente|cidade_cli|produto|vendedor|loja|cidade_loja|gerente|transporte)')::VARCHAR
        FROM presentation_candidates
    ) ON COLUMNS(*) INTO NAME coluna VALUE valor
)
SELECT coluna, valor, count(*) AS fact_rows
FROM used ANTI JOIN presentation_keys USING (coluna, valor)
GROUP BY ALL
