-- The freight of each delivered order. Its balanced shares must add up to this.
SELECT id_pedido, coalesce(sum(custo_frete), 0) AS charged FROM (SELECT DISTINCT * FROM typed_deliveries) GROUP BY ALL
