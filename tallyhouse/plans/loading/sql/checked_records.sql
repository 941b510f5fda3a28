-- The records of the known sources, with the reason and the field that make one bad.
-- uses: csv_records, declared_fields
WITH fields AS (
  SELECT file_id, record_no, place, name, type, required,
    CASE WHEN type = 'string' THEN texts[place] ELSE nullif(texts[place], '') END AS text
  FROM csv_records JOIN declared_fields USING (source_table)
  WHERE record_no > 0
), judged AS (
  SELECT *, CASE
    WHEN text IS NULL THEN CASE WHEN required THEN 'required' END
    WHEN NOT CASE type
      WHEN 'bigint' THEN regexp_full_match(text, '-?\d{1,29}') AND try_cast(text AS BIGINT) IS NOT NULL
      WHEN 'decimal(38,9)' THEN regexp_full_match(text, '-?\d{1,29}(\.\d+)?')
      WHEN 'boolean' THEN lower(text) IN ('true', 'false', '1', '0')
      WHEN 'date' THEN regexp_full_match(text, '\d{4}-\d\d-\d\d') AND try_cast(text AS DATE) IS NOT NULL
      WHEN 'timestamp_ntz' THEN try_cast(text AS TIMESTAMP) IS NOT NULL
        AND regexp_full_match(text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
      WHEN 'binary' THEN length(text) % 4 = 0 AND regexp_full_match(text, '[A-Za-z0-9+/]+={0,2}')
      ELSE true END THEN 'type' END AS fault
  FROM fields
), faults AS (
  SELECT file_id, record_no, count(*) AS width,
    arg_min(fault, place) FILTER (fault IS NOT NULL) AS fault,
    arg_min(name, place) FILTER (fault IS NOT NULL) AS name
  FROM judged GROUP BY ALL
)
SELECT file_id, feed, source_table, record_no, texts,
  CASE WHEN open_quote THEN 'open_quote' WHEN len(texts) <> width THEN 'field_count' ELSE fault END AS reason,
  CASE WHEN NOT open_quote AND len(texts) = width THEN name END AS field
FROM csv_records JOIN faults USING (file_id, record_no)
