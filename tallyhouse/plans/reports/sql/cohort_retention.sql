-- uses: current_orders
WITH firsts AS (
  SELECT customerid, min(orderdate) AS first_order, strftime(first_order, '%Y%m') AS cohort FROM current_orders GROUP BY 1
), members AS (
  SELECT *, count(*) OVER (PARTITION BY cohort) AS cohort_size FROM firsts
)
SELECT cohort, date_diff('month', first_order, orderdate)::INTEGER AS age_months, cohort_size,
  count(DISTINCT customerid) AS n_active, n_active / cohort_size AS retention, sum(subtotal) AS revenue
FROM current_orders JOIN members USING (customerid) GROUP BY 1, 2, 3
