-- The fact with the whole product in each line. An unknown product is a struct of nulls and sorts first.
-- uses: fact_sales, dim_product
SELECT sale.* EXCLUDE (line),
  list({
    'producto': struct_pack(productoid, producto, codigoproducto, flagproductoterminado, color, costoestandar,
      preciolista, subcategoria, categoria, modelo),
    'cantidad': line.cantidad, 'monto': line.monto}
    ORDER BY productoid NULLS FIRST, subcategoria NULLS FIRST, categoria NULLS FIRST, modelo NULLS FIRST,
      line.cantidad, line.monto) AS detalle
FROM (SELECT * EXCLUDE (detalle), unnest(detalle) AS line FROM fact_sales) sale
LEFT JOIN dim_product ON line.productoid = productoid
GROUP BY ALL
