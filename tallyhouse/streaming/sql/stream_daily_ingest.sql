-- uses: daily_ingest
SELECT DISTINCT * FROM daily_ingest
