-- uses: answered_requests, good_rows
SELECT station_id, month[:4]::INTEGER AS year,
  count(page_id) FILTER (reason IS NULL) AS n_loaded, count(*) FILTER (page_id IS NULL) AS n_missing,
  count(reason) AS n_bad, coalesce(sum(n), 0)::BIGINT AS n_rows
FROM answered_requests LEFT JOIN (SELECT page_id, count(*) AS n FROM good_rows GROUP BY 1) USING (page_id)
GROUP BY ALL
