-- uses: identified_pages
WITH fetches AS (
  SELECT url, station_id, month, kind, fetched_at,
    CASE WHEN regexp_full_match(month, '\d{6}') THEN try_strptime(month, '%Y%m')::DATE END AS first_day,
    max(fetched_at) OVER (PARTITION BY url) AS last_fetched_at
  FROM identified_pages WHERE kind IS NOT NULL AND NOT failed
)
SELECT url, station_id, month, kind, fetched_at, last_fetched_at::DATE > last_day(first_day) AS is_completed,
  (last_day(first_day) - greatest(first_day, fetched_at::DATE) + 1)::INTEGER AS n_days_left
FROM fetches WHERE fetched_at::DATE <= last_day(first_day)
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC) = 1
