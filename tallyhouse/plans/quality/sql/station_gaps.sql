-- uses: daily_upsert
WITH gaps AS (
  SELECT station_id, date + 1 AS gap_start, lead(date) OVER (PARTITION BY station_id ORDER BY date) - 1 AS gap_end
  FROM daily_upsert WHERE coalesce(temperature_max, temperature_min, humidity, precipitation) IS NOT NULL
  QUALIFY gap_start <= gap_end
)
SELECT gaps.*, gap_end - gap_start + 1 AS n_days, gap_end - gap_start + 1 - count(date) AS n_absent
FROM gaps LEFT JOIN daily_upsert day ON day.station_id = gaps.station_id AND date BETWEEN gap_start AND gap_end
GROUP BY 1, 2, 3
