-- By brute force.
WITH RECURSIVE members AS (
  SELECT DISTINCT salesorderid, productsubcategoryid AS item
  FROM raw_order_detail JOIN raw_product USING (productid) WHERE item IS NOT NULL
), subsets AS (
  SELECT salesorderid, item::VARCHAR AS subcategories, item AS greatest, 1 AS size FROM members
  UNION ALL
  SELECT salesorderid, subcategories || ',' || item, item, size + 1
  FROM subsets JOIN members USING (salesorderid) WHERE item > greatest AND size < 4
)
SELECT subcategories, count(*) AS n_baskets, count(*) / (SELECT count(DISTINCT salesorderid) FROM members) AS support
FROM subsets GROUP BY 1
HAVING count(*) >= 5 AND 100 * count(*) >= (SELECT count(DISTINCT salesorderid) FROM members)
