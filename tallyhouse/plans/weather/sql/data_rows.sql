-- The data rows of all daily and hourly pages, with the first measure that is not allowed.
-- uses: page_rows
SELECT page_id, fetched_at, station_id, month, kind, row_idx, cells,
  cells[CASE kind WHEN 'daily' THEN 2 ELSE 3 END:] AS measures,
  len(cells) <> CASE kind WHEN 'daily' THEN 5 ELSE 7 END AS misshapen,
  list_filter(measures, lambda cell: NOT regexp_full_match(cell, '(-?\d{1,29}(\.\d+)?|S/D|T)?'))[1] AS unfit
FROM page_rows JOIN identified_pages USING (page_id)
WHERE table_idx = 1 AND row_idx >= CASE kind WHEN 'daily' THEN 2 WHEN 'hourly' THEN 1 END
