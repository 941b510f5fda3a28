-- uses: checked_records
WITH written AS (
  SELECT productid, modifieddate, listprice, standardcost, NULL AS file_id, NULL AS record_no FROM raw_product
  UNION ALL
  SELECT try_cast(texts[1] AS BIGINT), texts[25], try_cast(texts[10] AS DECIMAL(38,9)),
    try_cast(texts[9] AS DECIMAL(38,9)), file_id, record_no
  FROM checked_records WHERE feed = 'delta' AND source_table = 'Product' AND reason IS NULL
), versions AS (
  SELECT *, try_cast(modifieddate AS TIMESTAMP) AS valid_from FROM written
  WHERE regexp_full_match(modifieddate, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
    AND valid_from IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY productid, valid_from ORDER BY file_id DESC NULLS LAST, record_no DESC) = 1
), changes AS (
  SELECT * FROM versions
  QUALIFY lag([listprice, standardcost]) OVER (PARTITION BY productid ORDER BY valid_from)
    IS DISTINCT FROM [listprice, standardcost]
)
SELECT productid, valid_from, lead(valid_from) OVER (PARTITION BY productid ORDER BY valid_from) AS valid_to,
  listprice, standardcost, valid_to IS NULL AS is_current
FROM changes
