-- uses: current_orders, distinct_lines
SELECT salesorderid,
  CASE WHEN subtotal IS NULL THEN 'no_header' WHEN n IS NULL THEN 'no_lines'
    WHEN abs(subtotal - lines_total) > 0.01 THEN 'amount' END AS issue,
  coalesce(n, 0) AS n_lines, subtotal, lines_total, subtotal - lines_total AS difference
FROM current_orders
FULL JOIN (SELECT salesorderid, count(*) AS n, sum(linetotal) AS lines_total FROM distinct_lines GROUP BY 1)
  USING (salesorderid)
WHERE issue IS NOT NULL
