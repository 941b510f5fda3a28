-- Every page with the reason why it is bad, if it is.
-- uses: data_rows
WITH faults AS (
  SELECT page_id, min(row_idx) FILTER (misshapen) AS misshapen_row,
    min(row_idx) FILTER (unfit IS NOT NULL) AS unfit_row, arg_min(unfit, row_idx) FILTER (unfit IS NOT NULL) AS unfit,
    bool_or(list_has_any(measures, ['S/D', 'T'])) AS marked
  FROM data_rows GROUP BY page_id
)
SELECT page_id, url, fetched_at, station_id, month, kind, coalesce(marked, false) AS marked,
  CASE WHEN kind IS NULL THEN 'unknown_url' WHEN failed THEN 'no_html' WHEN len(markup) < 2 THEN 'no_table'
    WHEN misshapen_row IS NOT NULL THEN 'width' WHEN unfit_row IS NOT NULL THEN 'value' END AS reason,
  coalesce(misshapen_row, unfit_row)::INTEGER AS row_idx,
  CASE WHEN misshapen_row IS NULL THEN unfit END AS cell
FROM identified_pages LEFT JOIN faults USING (page_id)
