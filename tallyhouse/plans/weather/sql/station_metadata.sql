-- uses: page_rows
SELECT page_id, row_idx::INTEGER AS row_idx, pair_idx, replace(cells[2 * pair_idx + 1], chr(160) || ':', '') AS key,
  nullif(cells[2 * pair_idx + 2], '') AS value
FROM (SELECT *, unnest([0, 1, 2]) AS pair_idx FROM page_rows WHERE table_idx = 0 AND row_idx > 0)
WHERE key IS NOT NULL AND NOT (pair_idx = 2 AND row_idx = n_rows - 1)
