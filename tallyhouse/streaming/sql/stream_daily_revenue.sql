-- uses: current_orders
SELECT orderdate::DATE AS sale_date, territoryid, count(*) AS n_orders, count(*) FILTER (status = 5) AS n_shipped,
  sum(subtotal) AS revenue
FROM current_orders GROUP BY ALL
