-- uses: daily_upsert
WITH days AS (
  SELECT *, year(date)::INTEGER AS year FROM daily_upsert
), five_days AS (
  SELECT station_id, year, sum(precipitation) AS rain
  FROM (SELECT *, date + unnest([0, 1, 2, 3, 4]) AS last_day FROM days)
  GROUP BY station_id, year, last_day HAVING count(precipitation) = 5
), spells AS (
  SELECT station_id, year, count(*) AS length, min(date) AS start
  FROM (
    SELECT *, date - (row_number() OVER (PARTITION BY station_id, year ORDER BY date))::INTEGER AS spell
    FROM days WHERE precipitation < 1)
  GROUP BY station_id, year, spell
  QUALIFY row_number() OVER (PARTITION BY station_id, year ORDER BY length DESC, start) = 1
)
SELECT station_id, year, count(*) AS n_days, count(*) FILTER (temperature_min < 0) AS frost_days,
  max(precipitation) AS max_rain_1d, max(rain) AS max_rain_5d, coalesce(max(length), 0) AS dry_spell_days,
  max(start) AS dry_spell_start
FROM days
LEFT JOIN (SELECT station_id, year, max(rain) AS rain FROM five_days GROUP BY ALL) USING (station_id, year)
LEFT JOIN spells USING (station_id, year)
GROUP BY station_id, year
