-- uses: daily_upsert
SELECT station_id, strftime(date, '%Y%m') AS month, count(*) AS n_days, count(precipitation) AS n_rain_readings,
  count(*) FILTER (precipitation >= 1) AS n_wet_days, avg(temperature_max)::DOUBLE AS mean_max,
  avg(temperature_min)::DOUBLE AS mean_min, avg(humidity)::DOUBLE AS mean_humidity,
  sum(precipitation) AS precipitation, max(normal)::DOUBLE AS normal_max
FROM (SELECT *, avg(temperature_max) OVER (PARTITION BY station_id, month(date)) AS normal FROM daily_upsert)
GROUP BY 1, 2
