-- Rows per warehouse dimension.
SELECT unnest(['dim_faixa_etaria', 'dim_cidade', 'dim_transporte', 'dim_produto', 'dim_loja', 'dim_vendedor',
               'dim_cliente', 'dim_tempo']) AS tabela,
       unnest([(SELECT count(*) FROM age_bands), (SELECT count(*) FROM dim_city),
               (SELECT count(*) FROM dim_carrier), (SELECT count(*) FROM dim_product),
               (SELECT count(*) FROM dim_store), (SELECT count(*) FROM dim_seller),
               (SELECT count(*) FROM dim_customer), (SELECT count(*) FROM dim_calendar)]) AS qtde
