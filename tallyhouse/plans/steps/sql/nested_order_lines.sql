SELECT salesorderid AS ventaid, sum(linetotal) AS total,
  list_sort(list({'productoid': productid, 'cantidad': orderqty, 'monto': linetotal})) AS lines
FROM raw_order_detail GROUP BY 1
