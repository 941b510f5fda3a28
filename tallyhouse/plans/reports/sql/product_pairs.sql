-- By brute force.
WITH members AS (
  SELECT salesorderid, productid, count(*) OVER (PARTITION BY productid) AS n
  FROM (SELECT DISTINCT salesorderid, productid FROM raw_order_detail)
)
SELECT a.productid AS product_a, b.productid AS product_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
  count(*) * (SELECT count(DISTINCT salesorderid) FROM members) / (a.n * b.n) AS lift
FROM members a JOIN members b ON a.salesorderid = b.salesorderid AND a.productid < b.productid
GROUP BY a.productid, b.productid, a.n, b.n HAVING count(*) >= 3
