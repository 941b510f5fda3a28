-- The data rows of good pages. In `zeroed` both marks are 0; in `exact` no data is null and a trace is 0.1.
-- uses: checked_pages
SELECT data_rows.*, marked, nullif(cells[1], '') AS date_text,
  CASE WHEN regexp_full_match(cells[1], CASE data_rows.kind WHEN 'daily' THEN '\d{4}-\d\d-\d\d' ELSE '\d{4}/\d\d/\d\d' END)
    THEN try_cast(replace(cells[1], '/', '-') AS DATE) END AS day,
  CASE WHEN regexp_full_match(cells[2], '([01]\d|2[0-3]):[0-5]\d') THEN day + try_cast(cells[2] AS TIME) END
    AS observed_at,
  list_transform(measures, lambda cell: CASE WHEN cell IN ('S/D', 'T') THEN 0 ELSE try_cast(cell AS DOUBLE) END)
    AS zeroed,
  list_transform(measures, lambda cell: try_cast(CASE cell WHEN 'T' THEN '0.1' ELSE cell END AS DECIMAL(38,9)))
    AS exact
FROM data_rows JOIN checked_pages USING (page_id)
WHERE reason IS NULL
