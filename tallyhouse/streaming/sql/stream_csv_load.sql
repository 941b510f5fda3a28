-- uses: checked_records
WITH files AS (
  SELECT feed, source_table, min(file_id) AS file_id, count(*) - 1 AS n_resent
  FROM csv_files SEMI JOIN declared_fields USING (source_table) GROUP BY feed, source_table, file_path, content
), records AS (
  SELECT file_id, count(*) - count(reason) AS n_loaded, count(reason) AS n_bad FROM checked_records GROUP BY 1
)
SELECT feed, source_table, count(*) AS n_files, sum(n_resent)::BIGINT AS n_resent,
  coalesce(sum(n_loaded), 0)::BIGINT AS n_loaded, coalesce(sum(n_bad), 0)::BIGINT AS n_bad
FROM files LEFT JOIN records USING (file_id) GROUP BY 1, 2
