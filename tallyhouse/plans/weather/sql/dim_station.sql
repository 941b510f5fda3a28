-- uses: described_pages
SELECT * EXCLUDE (fetched_at) FROM described_pages
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY fetched_at DESC, page_id DESC) = 1
