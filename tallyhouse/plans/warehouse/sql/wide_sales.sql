-- An unmatched key takes the dimension's row of nulls.
-- uses: sales_with_products, dim_customer, dim_store, dim_territory, dim_salesperson
SELECT ventaid, fechaventa, flagventaonline, estado, items, montototal, detalle,
  buyer AS cliente, store AS distribuidor, territory AS territorio, seller AS vendedor
FROM sales_with_products sale
LEFT JOIN dim_customer buyer ON buyer.clienteid = sale.clienteid
LEFT JOIN dim_store store ON store.distribuidorid = sale.distribuidorid
LEFT JOIN dim_territory territory ON territory.territorioid = sale.territorioid
LEFT JOIN dim_salesperson seller ON seller.vendedorid = sale.vendedorid
