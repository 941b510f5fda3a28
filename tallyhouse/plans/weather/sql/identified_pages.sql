-- Every page with what its url asks for, and the markup of its tables.
SELECT page_id, url, fetched_at, html IS NULL AS failed,
  regexp_extract(url, '[?&]estaciones=([^&]*)', 1) AS station_id,
  regexp_extract(url, '[?&]CBOFiltro=([^&]*)', 1) AS month,
  CASE WHEN station_id <> '' AND month <> '' THEN
    CASE regexp_extract(url, '[?&]estado=([^&]*)', 1) WHEN 'REAL' THEN 'daily' WHEN 'AUTOMATICA' THEN 'hourly' END
  END AS kind,
  regexp_split_to_array(regexp_replace(html, '(?is)<!--.*?-->|<script.*?</script>', '', 'g'), '(?i)<table[^>]*>')[2:]
    AS markup
FROM station_pages
