-- uses: csv_typed_scan
SELECT * FROM raw_order_header
UNION ALL BY NAME
SELECT * EXCLUDE (file_id, record_no) FROM csv_typed_scan
WHERE file_id IN (SELECT file_id FROM csv_files WHERE feed = 'delta')
