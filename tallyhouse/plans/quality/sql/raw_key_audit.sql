WITH audited AS (
  SELECT 'raw_order_header.salesorderid' AS audit, salesorderid::VARCHAR AS key, t::VARCHAR AS whole
  FROM raw_order_header t
  UNION ALL SELECT 'raw_order_detail.salesorderdetailid', salesorderdetailid::VARCHAR, t::VARCHAR FROM raw_order_detail t
  UNION ALL SELECT 'raw_customer.personid', personid::VARCHAR, t::VARCHAR FROM raw_customer t
  UNION ALL SELECT 'station_pages.url', url, t::VARCHAR FROM station_pages t
  UNION ALL SELECT source_table || '.businessentityid', businessentityid::VARCHAR, t::VARCHAR FROM raw_contact t
  WHERE source_table IN ('BusinessEntityAddress', 'EmailAddress', 'PersonPhone')
), keys AS (
  SELECT audit, key, count(*) AS n, count(DISTINCT whole) AS n_variants FROM audited GROUP BY ALL
)
SELECT audit, sum(n)::BIGINT AS n_rows, coalesce(sum(n) FILTER (key IS NULL), 0)::BIGINT AS n_null,
  count(key) AS n_keys, count(key) FILTER (n > 1) AS n_repeated_keys,
  count(key) FILTER (n_variants > 1) AS n_conflicting_keys, coalesce(max(n) FILTER (key IS NOT NULL), 0) AS max_rows
FROM keys GROUP BY audit
