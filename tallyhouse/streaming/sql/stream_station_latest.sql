-- uses: good_rows
WITH observed AS (
  SELECT page_id, max(day) AS day FROM good_rows WHERE list_count(exact) > 0 GROUP BY 1
)
SELECT station_id, kind, count(*) AS n_pages, count(reason) AS n_bad, max(fetched_at) AS last_fetched_at,
  first(reason IS NULL ORDER BY fetched_at DESC, page_id DESC) AS last_page_good, max(day) AS last_reading_date
FROM checked_pages LEFT JOIN observed USING (page_id) WHERE kind IS NOT NULL GROUP BY 1, 2
