-- uses: table_audits
SELECT table_name, CASE table_name WHEN 'TablonVentas' THEN 'analytics_zone' ELSE 'staging_zone' END AS zone,
  n_rows, n_keys
FROM table_audits
