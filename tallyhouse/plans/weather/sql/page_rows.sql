-- The rows of tables 0 and 1. Cells repeat across columns; the site spans rows only in its headers.
-- uses: identified_pages
WITH page_tables AS (
  SELECT page_id, generate_subscripts(markup[:2], 1) - 1 AS table_idx,
    regexp_split_to_array(regexp_replace(unnest(markup[:2]), '(?is)</table>.*', ''), '(?i)<tr[^>]*>')[2:] AS trs
  FROM identified_pages
), table_rows AS (
  SELECT page_id, table_idx, len(trs) AS n_rows, generate_subscripts(trs, 1) - 1 AS row_idx,
    regexp_split_to_array(unnest(trs), '(?i)<t[dh]\b')[2:] AS tds
  FROM page_tables
)
SELECT page_id, table_idx, row_idx, n_rows,
  flatten(list_transform(tds, lambda td: repeat(
    [trim(regexp_replace(
      replace(replace(regexp_replace(regexp_replace('<' || td, '<[^>]*>', '', 'g'), '&nbsp;|&#160;', chr(160), 'g'),
        '&oacute;', chr(243)), '&aacute;', chr(225)),
      '\s+', ' ', 'g'), ' ' || chr(160))],
    coalesce(try_cast(regexp_extract(td, '^[^>]*colspan="?(\d+)', 1) AS INTEGER), 1)))) AS cells
FROM table_rows
