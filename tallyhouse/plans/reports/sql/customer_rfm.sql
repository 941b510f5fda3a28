-- uses: current_orders
WITH profiles AS (
  SELECT customerid, (SELECT max(orderdate)::DATE FROM current_orders) - max(orderdate)::DATE AS recency_days,
    count(*) AS frequency, sum(subtotal) AS monetary
  FROM current_orders GROUP BY customerid
)
SELECT *,
  (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS r_score,
  (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INTEGER AS f_score,
  (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM profiles
