-- uses: current_orders, distinct_lines, dim_product
SELECT strftime(orderdate, '%Y%m') AS month, categoria, subcategoria, count(*) AS n_lines,
  sum(orderqty)::BIGINT AS units, sum(linetotal) AS revenue, sum(orderqty * costoestandar) AS cost,
  sum(linetotal - orderqty * costoestandar) AS margin
FROM distinct_lines JOIN current_orders USING (salesorderid) LEFT JOIN dim_product ON productid = productoid
GROUP BY ALL
