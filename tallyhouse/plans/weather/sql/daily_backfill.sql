-- uses: answered_requests, good_rows
WITH readings AS (
  SELECT answered_requests.station_id, date_text, list_transform(measures, lambda cell:
    try_cast(CASE cell WHEN 'S/D' THEN '0' WHEN 'T' THEN '0.1' ELSE cell END AS DOUBLE)) AS numbers
  FROM answered_requests JOIN good_rows USING (page_id)
)
SELECT station_id, date_text AS date, numbers[1] AS temperature_max, numbers[2] AS temperature_min,
  numbers[3] AS humidity, numbers[4] AS precipitation
FROM readings
