-- uses: checked_records
WITH counts AS (
  SELECT source_table,
    (SELECT count(*) FROM csv_files f WHERE f.feed = 'full' AND f.source_table = s.source_table) AS n_files,
    (SELECT count(*) FROM checked_records r WHERE r.feed = 'full' AND r.source_table = s.source_table) AS n_records,
    (SELECT count(reason) FROM checked_records r WHERE r.feed = 'full' AND r.source_table = s.source_table) AS n_bad
  FROM (SELECT DISTINCT source_table FROM declared_fields) s
)
SELECT *, n_files > 0 AND n_bad = 0 AS replaced, CASE WHEN n_bad = 0 THEN n_records ELSE 0 END AS n_loaded
FROM counts
