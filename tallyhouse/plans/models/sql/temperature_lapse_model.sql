-- uses: daily_upsert, dim_station
WITH points AS (
  SELECT month(date)::INTEGER AS calendar_month, station_id, altitude / 1000 AS x, temperature_max::DOUBLE AS y
  FROM daily_upsert JOIN dim_station USING (station_id) WHERE x IS NOT NULL AND y IS NOT NULL
), lines AS (
  SELECT calendar_month, regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope_per_km
  FROM points GROUP BY 1 HAVING count(DISTINCT x) > 1
)
SELECT calendar_month, count(*) AS n_points, count(DISTINCT station_id) AS n_stations, intercept, slope_per_km,
  sqrt(avg(pow(y - intercept - slope_per_km * x, 2))) AS rmse
FROM points LEFT JOIN lines USING (calendar_month) GROUP BY calendar_month, intercept, slope_per_km
