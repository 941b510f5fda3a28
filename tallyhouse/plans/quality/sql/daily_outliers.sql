-- uses: daily_upsert
SELECT station_id, date, 'min_above_max' AS rule, temperature_min AS value FROM daily_upsert
WHERE temperature_min > temperature_max
UNION ALL SELECT station_id, date, 'humidity_range', humidity FROM daily_upsert WHERE humidity < 0 OR humidity > 100
UNION ALL SELECT station_id, date, 'negative_rain', precipitation FROM daily_upsert WHERE precipitation < 0
UNION ALL SELECT station_id, date, 'temperature_spike', temperature_max FROM daily_upsert
QUALIFY abs(temperature_max - median(temperature_max) OVER (PARTITION BY station_id, month(date))) > 10
