-- uses: good_rows
SELECT station_id, observed_at, exact[1] AS temperature, exact[2] AS precipitation, exact[3] AS humidity,
  exact[4] AS wind_direction, exact[5] AS wind_velocity, page_id
FROM good_rows WHERE kind = 'hourly' AND observed_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_id, observed_at ORDER BY fetched_at DESC, page_id DESC, row_idx DESC) = 1
