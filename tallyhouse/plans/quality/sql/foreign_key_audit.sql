WITH uses(child_table, child_column, value, known) AS (
  SELECT 'raw_order_detail', 'salesorderid', salesorderid,
    salesorderid IN (SELECT salesorderid FROM raw_order_header) FROM raw_order_detail
  UNION ALL SELECT 'raw_order_detail', 'productid', productid,
    productid IN (SELECT productid FROM raw_product) FROM raw_order_detail
  UNION ALL SELECT 'raw_order_header', 'customerid', customerid,
    customerid IN (SELECT customerid FROM raw_customer) FROM raw_order_header
  UNION ALL SELECT 'raw_order_header', 'salespersonid', salespersonid,
    salespersonid IN (SELECT businessentityid FROM raw_lookup WHERE source_table = 'SalesPerson') FROM raw_order_header
  UNION ALL SELECT 'raw_order_header', 'territoryid', territoryid,
    territoryid IN (SELECT territoryid FROM raw_lookup WHERE source_table = 'SalesTerritory') FROM raw_order_header
  UNION ALL SELECT 'raw_customer', 'personid', personid,
    personid IN (SELECT businessentityid FROM raw_person) FROM raw_customer
  UNION ALL SELECT 'raw_customer', 'storeid', storeid,
    storeid IN (SELECT businessentityid FROM raw_store) FROM raw_customer
  UNION ALL SELECT 'raw_contact', 'addressid', addressid,
    addressid IN (SELECT addressid FROM raw_address) FROM raw_contact
  UNION ALL SELECT 'raw_contact', 'phonenumbertypeid', phonenumbertypeid,
    phonenumbertypeid IN (SELECT phonenumbertypeid FROM raw_lookup WHERE source_table = 'PhoneNumberType')
  FROM raw_contact
  UNION ALL SELECT 'raw_address', 'stateprovinceid', stateprovinceid,
    stateprovinceid IN (SELECT stateprovinceid FROM raw_lookup WHERE source_table = 'StateProvince') FROM raw_address
  UNION ALL SELECT 'raw_product', 'productsubcategoryid', productsubcategoryid,
    productsubcategoryid IN (SELECT productsubcategoryid FROM raw_lookup WHERE source_table = 'ProductSubcategory')
  FROM raw_product
  UNION ALL SELECT 'raw_product', 'productmodelid', productmodelid,
    productmodelid IN (SELECT productmodelid FROM raw_lookup WHERE source_table = 'ProductModel') FROM raw_product
)
SELECT child_table, child_column, count(*) AS n_rows, count(*) - count(value) AS n_null,
  count(value) FILTER (known IS NOT TRUE) AS n_orphans, count(DISTINCT value) FILTER (known IS NOT TRUE) AS n_orphan_keys
FROM uses GROUP BY ALL
