-- uses: fact_sales, dim_product
SELECT ventaid, fechaventa, estado, line.productoid, line.cantidad, line.monto, producto, subcategoria, categoria
FROM (SELECT *, unnest(detalle) AS line FROM fact_sales)
LEFT JOIN dim_product ON dim_product.productoid = line.productoid
