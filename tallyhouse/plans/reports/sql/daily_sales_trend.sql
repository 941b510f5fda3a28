-- uses: current_orders
WITH calendar AS (
  SELECT territoryid, unnest((
    SELECT generate_series(min(orderdate)::DATE, max(orderdate)::DATE, INTERVAL 1 DAY) FROM current_orders
  ))::DATE AS sale_date
  FROM (SELECT DISTINCT territoryid FROM current_orders)
), days AS (
  SELECT calendar.*, count(salesorderid) AS n_orders, coalesce(sum(subtotal), 0) AS revenue
  FROM calendar LEFT JOIN current_orders sale
    ON sale.territoryid IS NOT DISTINCT FROM calendar.territoryid AND orderdate::DATE = sale_date
  GROUP BY ALL
)
SELECT *,
  sum(revenue) OVER (PARTITION BY territoryid ORDER BY sale_date RANGE INTERVAL 27 DAY PRECEDING) AS revenue_28d,
  sum(revenue) OVER (PARTITION BY territoryid, year(sale_date) ORDER BY sale_date) AS revenue_ytd,
  sum(revenue) OVER (PARTITION BY territoryid ORDER BY sale_date
    RANGE BETWEEN INTERVAL 364 DAY PRECEDING AND INTERVAL 364 DAY PRECEDING) AS revenue_last_year
FROM days
