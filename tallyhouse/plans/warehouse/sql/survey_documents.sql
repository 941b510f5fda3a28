-- The surveys with the name of their root, which is null unless the document ends by closing it.
WITH surveys AS (
  SELECT 'person' AS source, businessentityid, demographics, 'IndividualSurvey' AS wanted FROM raw_person
  UNION ALL
  SELECT 'store', businessentityid, demographics, 'StoreSurvey' FROM raw_store
)
SELECT *, CASE WHEN regexp_extract(demographics, '^\s*<(\w+)', 1) = regexp_extract(demographics, '</(\w+)>\s*$', 1)
  THEN nullif(regexp_extract(demographics, '^\s*<(\w+)', 1), '') END AS root
FROM surveys
WHERE demographics IS NOT NULL
