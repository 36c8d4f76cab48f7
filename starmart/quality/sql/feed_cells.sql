-- Every value of the nine feeds, with its table and column.
SELECT 'clientes' AS tabela, * FROM clientes UNPIVOT INCLUDE NULLS (valor FOR coluna IN (COLUMNS(*)))
UNION ALL SELECT 'cidades', * FROM cidades UNPIVOT INCLUDE NULLS (valor FOR coluna IN (COLUMNS(*)))
UNION ALL SELECT 'produtos', * FROM produtos UNPIVOT INCLUDE NULLS (valor FOR coluna IN (COLUMNS(*)))
UNION ALL SELECT 'lojas', * FROM lojas UNPIVOT INCLUDE NULLS (valor FOR coluna IN (COLUMNS(*)))
UNION ALL SELECT 'vendedores', * FROM vendedores UNPIVOT INCLUDE NULLS (valor FOR coluna IN (COLUMNS(*)))
UNION ALL SELECT 'gerentes', * FROM gerentes UNPIVOT INCLUDE NULLS (valor FOR coluna IN (COLUMNS(*)))
UNION ALL SELECT 'pedidos', * FROM pedidos UNPIVOT INCLUDE NULLS (valor FOR coluna IN (COLUMNS(*)))
UNION ALL SELECT 'itens_pedidos', * FROM itens_pedidos UNPIVOT INCLUDE NULLS (valor FOR coluna IN (COLUMNS(*)))
UNION ALL SELECT 'entregas', * FROM entregas UNPIVOT INCLUDE NULLS (valor FOR coluna IN (COLUMNS(*)))
