-- The non-empty answers of the readable surveys: as written, and as `fit` text if they fit their type.
-- uses: survey_documents
WITH elements AS (
  SELECT source, businessentityid, regexp_extract_all(demographics, '<\w+>[^<]*</') AS found
  FROM survey_documents WHERE root = wanted
), numbered AS (
  SELECT source, businessentityid, unnest(found) AS element, generate_subscripts(found, 1) AS place FROM elements
), answers AS (
  SELECT source, businessentityid, regexp_extract(element, '\w+') AS answer,
    trim(replace(replace(replace(regexp_extract(arg_max(element, place), '>([^<]*)', 1),
      '&lt;', '<'), '&gt;', '>'), '&amp;', '&'), E' \t\r\n') AS value
  FROM numbered GROUP BY 1, 2, 3
)
SELECT *, CASE
  WHEN answer = 'TotalPurchaseYTD' THEN CASE WHEN regexp_full_match(value, '-?\d{1,29}(\.\d+)?') THEN value END
  WHEN answer IN ('DateFirstPurchase', 'BirthDate') THEN CASE
    WHEN regexp_full_match(value, '\d{4}-\d\d-\d\dZ?') THEN try_cast(value[:10] AS DATE)::VARCHAR END
  WHEN answer IN ('TotalChildren', 'NumberChildrenAtHome', 'HomeOwnerFlag', 'NumberCarsOwned', 'AnnualSales',
      'AnnualRevenue', 'YearOpened', 'SquareFeet', 'NumberEmployees')
    THEN CASE WHEN regexp_full_match(value, '-?\d{1,29}') THEN try_cast(value AS BIGINT)::VARCHAR END
  ELSE value END AS fit
FROM answers
WHERE value <> ''
