-- uses: good_rows
SELECT station_id, date_text AS date, exact[1]::DOUBLE AS temperature_max, exact[2]::DOUBLE AS temperature_min,
  exact[3]::DOUBLE AS humidity, exact[4]::DOUBLE AS precipitation
FROM good_rows WHERE kind = 'daily'
