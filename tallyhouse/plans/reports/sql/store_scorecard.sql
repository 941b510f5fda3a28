-- uses: current_orders, dim_store
WITH stores AS (
  SELECT distribuidorid AS storeid, distribuidor AS name, especialidad AS specialty, ventasanuales AS annual_sales,
    numeroempleados AS employees, count(salesorderid) AS n_orders, count(DISTINCT sale.customerid) AS n_buyers,
    coalesce(sum(subtotal), 0) AS revenue, max(orderdate) AS last_order
  FROM (SELECT DISTINCT * FROM dim_store)
  LEFT JOIN raw_customer account ON account.storeid = distribuidorid
  LEFT JOIN current_orders sale ON sale.customerid = account.customerid
  GROUP BY ALL
)
SELECT *, CASE WHEN annual_sales > 0 THEN revenue::DOUBLE / annual_sales END AS purchase_share FROM stores
