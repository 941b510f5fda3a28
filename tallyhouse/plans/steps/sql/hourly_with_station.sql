-- uses: hourly_readings
SELECT * FROM hourly_readings
