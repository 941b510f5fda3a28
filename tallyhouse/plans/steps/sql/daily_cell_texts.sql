-- uses: good_rows
SELECT page_id, (row_idx - 2)::INTEGER AS row_no, date_text AS date, nullif(cells[2], '') AS temperature_max,
  nullif(cells[3], '') AS temperature_min, nullif(cells[4], '') AS humidity, nullif(cells[5], '') AS precipitation
FROM good_rows WHERE kind = 'daily'
