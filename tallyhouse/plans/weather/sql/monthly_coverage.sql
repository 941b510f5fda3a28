-- uses: daily_backfill
SELECT CASE WHEN regexp_full_match(date, '\d{4}-\d\d-\d\d') THEN strftime(try_cast(date AS DATE), '%Y%m') END AS m,
  count(*) AS n
FROM daily_backfill GROUP BY m ORDER BY m NULLS FIRST
