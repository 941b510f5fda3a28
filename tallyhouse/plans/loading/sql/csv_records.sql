-- The records of every CSV file, from its header as number 0, with the texts of their fields.
WITH files AS (
  SELECT file_id, feed, source_table, file_path,
    list_filter(
      list_transform(
        regexp_extract_all(content, '(?:"(?:[^"]|"")*"?)?[^,\n]*(?:,(?:"(?:[^"]|"")*"?)?[^,\n]*)*(?:\n|$)'),
        lambda record: if(regexp_full_match(record, '(?:(?:"(?:[^"]|"")*")?(?:[^",][^,]*)?,)*"(?:[^"]|"")*'),
          record, regexp_replace(record, '\r?\n$', ''))),
      lambda record: record <> '') AS records
  FROM csv_files
), records AS (
  SELECT file_id, feed, source_table, file_path, generate_subscripts(records, 1) - 1 AS record_no,
    regexp_extract_all(',' || unnest(records), ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1) AS written
  FROM files
)
SELECT file_id, feed, source_table, file_path, record_no,
  regexp_full_match(written[-1], '"(?:[^"]|"")*') AS open_quote,
  list_transform(written, lambda field: CASE
    WHEN field LIKE '"%' THEN replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')
      || regexp_replace(field, '^"(?:[^"]|"")*"?', '')
    ELSE nullif(field, '') END) AS texts
FROM records
