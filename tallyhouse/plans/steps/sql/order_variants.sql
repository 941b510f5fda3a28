SELECT salesorderid AS ventaid, orderdate AS fechaventa, onlineorderflag AS flagventaonline, status AS estado,
  customerid AS clienteid, storeid AS distribuidorid, salespersonid AS vendedorid,
  raw_order_header.territoryid AS territorioid, count(*) AS copies
FROM raw_order_header LEFT JOIN raw_customer USING (customerid) GROUP BY ALL
