-- uses: current_orders, csv_typed_scan
WITH changes AS (
  SELECT * EXCLUDE (file_id, record_no) FROM csv_typed_scan
  WHERE file_id IN (SELECT file_id FROM csv_files WHERE feed = 'delta')
  QUALIFY row_number() OVER (
    PARTITION BY salesorderid ORDER BY revisionnumber DESC, file_id DESC, record_no DESC) = 1
), applied AS (
  SELECT c.*, CASE WHEN o.salesorderid IS NULL THEN 'inserted' ELSE 'updated' END AS action
  FROM changes c LEFT JOIN current_orders o ON o.salesorderid = c.salesorderid
  WHERE o.salesorderid IS NULL OR c.revisionnumber > o.revisionnumber
)
SELECT * FROM applied
UNION ALL BY NAME
SELECT *, 'kept' AS action FROM current_orders ANTI JOIN applied USING (salesorderid)
