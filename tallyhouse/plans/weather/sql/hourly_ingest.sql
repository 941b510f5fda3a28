-- uses: hourly_readings
SELECT * EXCLUDE (station_id) FROM hourly_readings
