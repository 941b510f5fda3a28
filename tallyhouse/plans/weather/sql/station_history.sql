-- uses: described_pages
WITH changes AS (
  SELECT * FROM (SELECT *, (department, province, district, latitude, longitude, altitude) AS said FROM described_pages)
  QUALIFY said IS DISTINCT FROM lag(said) OVER (PARTITION BY station_id ORDER BY fetched_at, page_id)
)
SELECT station_id, fetched_at AS valid_from,
  lead(fetched_at) OVER (PARTITION BY station_id ORDER BY fetched_at, page_id) AS valid_to,
  department, province, district, latitude, longitude, altitude, page_id, valid_to IS NULL AS is_current
FROM changes
