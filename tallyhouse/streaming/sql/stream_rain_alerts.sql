-- uses: good_rows
WITH rain AS (
  SELECT station_id, observed_at, max(exact[2]) AS rain FROM good_rows
  WHERE kind = 'hourly' AND observed_at IS NOT NULL AND exact[2] IS NOT NULL GROUP BY 1, 2
)
SELECT station_id, window_start, count(*) AS n_readings, sum(rain) AS total, max(rain) AS peak
FROM (SELECT *, time_bucket(INTERVAL 3 HOUR, observed_at) - to_hours(unnest([0, 3])) AS window_start FROM rain)
GROUP BY 1, 2 HAVING total >= 15
