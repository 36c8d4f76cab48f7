-- Brazil's five regions and the codes of their states.
SELECT * FROM (
    VALUES ('Norte', ['AC', 'AM', 'AP', 'PA', 'RO', 'RR', 'TO']),
           ('Nordeste', ['AL', 'BA', 'CE', 'MA', 'PB', 'PE', 'PI', 'RN', 'SE']),
           ('Centro-Oeste', ['DF', 'GO', 'MS', 'MT']),
           ('Sudeste', ['ES', 'MG', 'RJ', 'SP']),
           ('Sul', ['PR', 'RS', 'SC'])
) regions(regiao, states)
