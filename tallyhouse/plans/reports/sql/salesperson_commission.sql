-- uses: current_orders
WITH quarters AS (
  SELECT salespersonid, date_trunc('quarter', orderdate)::DATE AS quarter, count(*) AS n_orders, sum(subtotal) AS revenue
  FROM current_orders WHERE salespersonid IS NOT NULL GROUP BY ALL
), terms AS (
  SELECT businessentityid AS salespersonid, max(commissionpct) AS rate, max(salesquota) AS quota
  FROM raw_lookup WHERE source_table = 'SalesPerson' GROUP BY 1
)
SELECT quarters.*, round(revenue * rate, 2)::DECIMAL(38,2) AS commission, revenue >= quota AS quota_met,
  rank() OVER (PARTITION BY quarter ORDER BY revenue DESC) AS position
FROM quarters LEFT JOIN terms USING (salespersonid)
