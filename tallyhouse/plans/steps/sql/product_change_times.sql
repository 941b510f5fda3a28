SELECT productid, CASE
  WHEN regexp_full_match(modifieddate, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
  THEN try_cast(modifieddate AS TIMESTAMP) END AS modified_at
FROM raw_product
