-- uses: good_rows
SELECT station_id, day AS date, exact[1] AS temperature_max, exact[2] AS temperature_min, exact[3] AS humidity,
  exact[4] AS precipitation, page_id
FROM good_rows WHERE kind = 'daily' AND day IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_id, day ORDER BY fetched_at DESC, page_id DESC, row_idx DESC) = 1
