-- uses: current_orders, distinct_lines
SELECT salesorderid AS ventaid, orderdate AS fechaventa, status AS estado, customerid AS clienteid,
  storeid AS distribuidorid, count(productid) AS items, sum(linetotal) AS montototal,
  coalesce(list_sort(list({'productoid': productid, 'cantidad': orderqty, 'monto': linetotal})
    FILTER (productid IS NOT NULL)), []) AS detalle
FROM current_orders LEFT JOIN distinct_lines USING (salesorderid) LEFT JOIN raw_customer USING (customerid)
GROUP BY ALL
