-- uses: hourly_upsert
WITH winds AS (
  SELECT station_id, observed_at::DATE AS date, floor((wind_direction + 22.5) / 45)::INTEGER % 8 AS wind_sector
  FROM hourly_upsert WHERE wind_direction BETWEEN 0 AND 360 AND wind_velocity > 0
  GROUP BY 1, 2, 3
  QUALIFY row_number() OVER (PARTITION BY station_id, date ORDER BY count(*) DESC, wind_sector) = 1
), days AS (
  SELECT station_id, observed_at::DATE AS date, count(*) AS n_readings, max(temperature) AS temperature_max,
    min(temperature) AS temperature_min, avg(humidity)::DOUBLE AS humidity, sum(precipitation) AS precipitation,
    avg(wind_velocity)::DOUBLE AS wind_velocity
  FROM hourly_upsert GROUP BY 1, 2
)
SELECT * FROM days LEFT JOIN winds USING (station_id, date)
