-- uses: good_rows
WITH fetches AS (
  SELECT * FROM good_rows WHERE kind = 'daily' AND day IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY page_id, day ORDER BY row_idx DESC) = 1
), readings AS (
  SELECT station_id, day AS date, fetched_at, page_id, unnest(exact) AS value,
    unnest(['temperature_max', 'temperature_min', 'humidity', 'precipitation']) AS measure
  FROM fetches
)
SELECT station_id, date, measure, page_id, lag(page_id) OVER in_order AS old_page_id,
  lag(value) OVER in_order AS old_value, value AS new_value
FROM readings
WINDOW in_order AS (PARTITION BY station_id, date, measure ORDER BY fetched_at, page_id)
QUALIFY old_page_id IS NOT NULL AND old_value IS DISTINCT FROM new_value
