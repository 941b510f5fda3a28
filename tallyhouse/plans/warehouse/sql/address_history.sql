WITH versions AS (
  SELECT businessentityid, row_number() OVER in_order AS version, addressid, addresstypeid,
    modifieddate AS valid_from, lead(modifieddate) OVER in_order AS valid_to
  FROM raw_contact WHERE source_table = 'BusinessEntityAddress'
  WINDOW in_order AS (
    PARTITION BY businessentityid ORDER BY modifieddate, addressid NULLS FIRST, addresstypeid NULLS FIRST)
)
SELECT versions.*, valid_to IS NULL AS is_current, city, postalcode FROM versions LEFT JOIN raw_address USING (addressid)
