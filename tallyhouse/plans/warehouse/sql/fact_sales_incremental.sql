-- uses: fact_sales
WITH days AS (
  SELECT fechaventa::DATE AS sale_date, count(*) AS n_rows, sum(items)::BIGINT AS n_items, sum(montototal) AS amount
  FROM fact_sales GROUP BY 1
)
SELECT *, sale_date IN (
  SELECT orderdate::DATE FROM raw_order_header
  WHERE modifieddate >= '2022-06-01'
    OR salesorderid IN (SELECT salesorderid FROM raw_order_detail WHERE modifieddate >= '2022-06-01')) AS touched
FROM days
