-- The daily and hourly pages with a description, and what each says about its station.
-- uses: station_metadata
WITH pairs AS (
  SELECT *, try_cast(regexp_extract(value,
    '^(-?\d{1,29}(?:\.\d+)?)' || CASE key WHEN 'Altitud' THEN '(?: m)?$' ELSE '$' END, 1) AS DOUBLE) AS number
  FROM station_metadata
  QUALIFY row_number() OVER (PARTITION BY page_id, key ORDER BY row_idx, pair_idx) = 1
)
SELECT station_id, kind, max(value) FILTER (key = 'Departamento') AS department,
  max(value) FILTER (key = 'Provincia') AS province, max(value) FILTER (key = 'Distrito') AS district,
  max(number) FILTER (key = 'Latitud') AS latitude, max(number) FILTER (key = 'Longitud') AS longitude,
  max(number) FILTER (key = 'Altitud') AS altitude, page_id, fetched_at
FROM identified_pages JOIN pairs USING (page_id)
WHERE kind IS NOT NULL
GROUP BY ALL
