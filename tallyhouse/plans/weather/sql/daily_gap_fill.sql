-- Interpolates in whole billionths, because DuckDB divides decimals as doubles.
-- uses: daily_upsert
WITH calendar AS (
  SELECT station_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
  FROM daily_upsert GROUP BY station_id
), known AS (
  SELECT station_id, date, measure, value, (value * 1000000000)::HUGEINT AS billionths
  FROM daily_upsert UNPIVOT (value FOR measure IN (temperature_max, temperature_min))
), spans AS (
  SELECT *, lead(date) OVER in_order - date AS span, lead(billionths) OVER in_order AS next
  FROM known WINDOW in_order AS (PARTITION BY station_id, measure ORDER BY date)
  QUALIFY span <= 8
), weighted AS (
  SELECT *, billionths * (span - step) + next * step AS total FROM (SELECT *, unnest(range(1, span)) AS step FROM spans)
), completed AS (
  SELECT station_id, date, measure, value, false AS filled FROM known
  UNION ALL
  SELECT station_id, date + step::INTEGER, measure,
    ((sign(total) * ((abs(total) + span * 50000) // (span * 100000)))::DECIMAL(30,0) * 0.0001)::DECIMAL(38,9), true
  FROM weighted
)
SELECT station_id, date,
  (max(value) FILTER (measure = 'temperature_max'))::DECIMAL(38,9) AS temperature_max,
  (max(value) FILTER (measure = 'temperature_min'))::DECIMAL(38,9) AS temperature_min,
  count(*) FILTER (filled AND measure = 'temperature_max') > 0 AS max_filled,
  count(*) FILTER (filled AND measure = 'temperature_min') > 0 AS min_filled
FROM calendar LEFT JOIN completed USING (station_id, date)
GROUP BY station_id, date
