-- uses: current_orders, distinct_lines
WITH sales AS (
  SELECT territoryid, year(orderdate)::INTEGER AS year, productid, sum(linetotal) AS revenue,
    sum(orderqty)::BIGINT AS units, count(DISTINCT salesorderid) AS n_orders
  FROM distinct_lines JOIN current_orders USING (salesorderid) GROUP BY ALL
)
SELECT territoryid, year,
  row_number() OVER (PARTITION BY territoryid, year ORDER BY revenue DESC, productid)::INTEGER AS position,
  productid, name, revenue, units, n_orders
FROM sales LEFT JOIN raw_product USING (productid) QUALIFY position <= 10
