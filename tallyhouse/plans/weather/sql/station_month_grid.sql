WITH requests AS (
  SELECT station_id, alt, category, strftime(start, '%Y%m') AS month,
    printf('https://meteo.example/datos?estaciones=%s&CBOFiltro=%s&t_e=M&estado=%s&cod_old=&cate_esta=%s&alt=%s',
      station_id, month, CASE category WHEN 'CP' THEN 'REAL' ELSE 'AUTOMATICA' END, category, alt) AS url
  FROM (
    SELECT *, unnest(generate_series(DATE '2017-01-01', DATE '2022-06-01', INTERVAL 1 MONTH)) AS start
    FROM (SELECT DISTINCT * FROM stations WHERE category IN ('CP', 'EMA')))
)
SELECT requests.*, count(page_id) AS n_fetches, max(fetched_at) AS last_fetched_at
FROM requests LEFT JOIN station_pages USING (url) GROUP BY ALL
