SELECT salesorderid AS ventaid, orderdate AS fechaventa, onlineorderflag AS flagventaonline, status AS estado,
  customerid AS clienteid, storeid AS distribuidorid, salespersonid AS vendedorid,
  raw_order_header.territoryid AS territorioid, count(*) AS items, sum(linetotal) AS montototal,
  list_sort(list({'productoid': productid, 'cantidad': orderqty, 'monto': linetotal})) AS detalle
FROM raw_order_header
LEFT JOIN raw_order_detail USING (salesorderid)
LEFT JOIN raw_customer USING (customerid)
GROUP BY ALL
