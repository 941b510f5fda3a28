-- uses: wide_sales
SELECT 'DimPersona' AS table_name, count(*) AS n_rows, count(DISTINCT personaid) AS n_keys,
  NULL::DECIMAL(38,9) AS amount FROM dim_person
UNION ALL SELECT 'DimCliente', count(*), count(DISTINCT clienteid), NULL FROM dim_customer
UNION ALL SELECT 'DimVendedor', count(*), count(DISTINCT vendedorid), NULL FROM dim_salesperson
UNION ALL SELECT 'DimDistribuidor', count(*), count(DISTINCT distribuidorid), NULL FROM dim_store
UNION ALL SELECT 'DimTerritorio', count(*), count(DISTINCT territorioid), NULL FROM dim_territory
UNION ALL SELECT 'DimProducto', count(*), count(DISTINCT productoid), NULL FROM dim_product
UNION ALL SELECT 'FactVentas', count(*), count(DISTINCT ventaid), sum(montototal) FROM fact_sales
UNION ALL SELECT 'TablonVentas', count(*), count(DISTINCT ventaid), sum(montototal) FROM wide_sales
