-- uses: identified_pages
SELECT month, count(page_id) AS n_pages
FROM (SELECT strftime(unnest(generate_series(DATE '2017-01-01', DATE '2022-06-01', INTERVAL 1 MONTH)), '%Y%m') AS month)
LEFT JOIN identified_pages USING (month) GROUP BY month
