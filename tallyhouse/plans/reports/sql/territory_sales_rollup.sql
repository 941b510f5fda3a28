-- uses: current_orders
WITH territories AS (
  SELECT territoryid, min(territorygroup) AS territorygroup FROM raw_lookup WHERE source_table = 'SalesTerritory' GROUP BY 1
)
SELECT (3 - grouping(territorygroup) - grouping(territoryid) - grouping(month))::INTEGER AS level,
  territorygroup, territoryid, month, count(*) AS n_orders, count(*) FILTER (onlineorderflag) AS n_online,
  count(DISTINCT customerid) AS n_customers, sum(subtotal) AS revenue
FROM (SELECT *, strftime(orderdate, '%Y%m') AS month FROM current_orders) LEFT JOIN territories USING (territoryid)
GROUP BY ROLLUP (territorygroup, territoryid, month)
