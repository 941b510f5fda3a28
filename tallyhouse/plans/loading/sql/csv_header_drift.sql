-- uses: csv_records, declared_fields
WITH headers AS (
  SELECT source_table, list_transform(texts, lambda name: coalesce(lower(name), '')) AS header,
    count(*) AS n_files, min(file_path) AS example
  FROM csv_records WHERE record_no = 0 GROUP BY 1, 2
), names AS (
  SELECT source_table, list(if(name = 'territorygroup', 'group', name) ORDER BY place) AS declared
  FROM declared_fields GROUP BY 1
)
SELECT headers.*,
  CASE WHEN header = declared THEN 'matches' WHEN list_sort(header) = list_sort(declared) THEN 'reordered'
    ELSE 'differs' END AS verdict,
  list_sort(list_filter(declared, lambda name: name NOT IN header)) AS missing,
  list_sort(list_distinct(list_filter(header, lambda name: name NOT IN declared))) AS unknown
FROM headers JOIN names USING (source_table)
