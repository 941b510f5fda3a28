-- uses: good_rows
SELECT station_id, date_text AS date, zeroed[1] AS temperature_max, zeroed[2] AS temperature_min,
  zeroed[3] AS humidity, zeroed[4] AS precipitation
FROM good_rows WHERE kind = 'daily'
