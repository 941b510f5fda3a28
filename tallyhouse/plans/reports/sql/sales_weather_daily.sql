-- uses: current_orders, dim_station, daily_upsert
WITH sales AS (
  SELECT territoryid, orderdate::DATE AS sale_date, count(*) AS n_orders, sum(subtotal) AS revenue
  FROM current_orders WHERE territoryid IS NOT NULL GROUP BY ALL
), readings AS (
  SELECT *, date AS sale_date FROM daily_upsert JOIN (
    SELECT DISTINCT station_id, territoryid FROM dim_station
    JOIN raw_lookup ON source_table = 'StateProvince' AND name = department) USING (station_id)
)
SELECT sales.*, count(station_id) AS n_stations, avg(temperature_max)::DOUBLE AS mean_max,
  avg(precipitation)::DOUBLE AS mean_precipitation
FROM sales LEFT JOIN readings USING (territoryid, sale_date) GROUP BY ALL
