-- uses: current_orders
WITH moves AS (
  SELECT businessentityid, addressid, try_cast(modifieddate AS TIMESTAMP) AS address_since
  FROM raw_contact
  WHERE source_table = 'BusinessEntityAddress' AND addressid IS NOT NULL
    AND regexp_full_match(modifieddate, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
)
SELECT salesorderid, orderdate, personid, addressid, address_since, city, stateprovinceid
FROM current_orders
LEFT JOIN raw_customer USING (customerid)
LEFT JOIN moves ON businessentityid = personid AND address_since <= orderdate
LEFT JOIN raw_address USING (addressid)
QUALIFY row_number() OVER (PARTITION BY salesorderid ORDER BY address_since DESC, addressid DESC) = 1
