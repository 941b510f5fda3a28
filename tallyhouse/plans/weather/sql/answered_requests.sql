-- Each request of the daily backfill with its latest page.
-- uses: station_month_grid, checked_pages
SELECT request.station_id, request.month, page_id, reason
FROM station_month_grid request LEFT JOIN checked_pages USING (url)
WHERE category = 'CP'
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) = 1
