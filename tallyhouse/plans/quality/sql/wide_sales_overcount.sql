-- uses: current_orders, distinct_lines, wide_sales
WITH entries(origin, sold_at, amount) AS (
  SELECT 'true', orderdate, sum(linetotal) FROM current_orders LEFT JOIN distinct_lines USING (salesorderid)
  GROUP BY salesorderid, orderdate
  UNION ALL SELECT 'fact', fechaventa, montototal FROM fact_sales
  UNION ALL SELECT 'wide', fechaventa, montototal FROM wide_sales
)
SELECT strftime(sold_at, '%Y%m') AS month,
  count(*) FILTER (origin = 'true') AS n_orders, coalesce(sum(amount) FILTER (origin = 'true'), 0) AS true_amount,
  count(*) FILTER (origin = 'fact') AS fact_rows, coalesce(sum(amount) FILTER (origin = 'fact'), 0) AS fact_amount,
  count(*) FILTER (origin = 'wide') AS wide_rows, coalesce(sum(amount) FILTER (origin = 'wide'), 0) AS wide_amount
FROM entries GROUP BY 1
