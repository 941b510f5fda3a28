-- uses: survey_answers
WITH stores AS (
  SELECT businessentityid AS distribuidorid, name AS distribuidor,
    (max(fit) FILTER (answer = 'AnnualSales'))::BIGINT AS ventasanuales,
    (max(fit) FILTER (answer = 'AnnualRevenue'))::BIGINT AS ingresosanuales,
    max(fit) FILTER (answer = 'BankName') AS banco,
    max(fit) FILTER (answer = 'BusinessType') AS tiponegocio,
    (max(fit) FILTER (answer = 'YearOpened'))::BIGINT AS anoapertura,
    max(fit) FILTER (answer = 'Specialty') AS especialidad,
    (max(fit) FILTER (answer = 'SquareFeet'))::BIGINT AS metroscuadrados,
    max(fit) FILTER (answer = 'Brands') AS marcas,
    max(fit) FILTER (answer = 'Internet') AS internet,
    (max(fit) FILTER (answer = 'NumberEmployees'))::BIGINT AS numeroempleados
  FROM raw_store LEFT JOIN (SELECT * FROM survey_answers WHERE source = 'store') USING (businessentityid)
  GROUP BY 1, 2
)
SELECT stores.* FROM stores LEFT JOIN raw_customer ON storeid = distribuidorid AND personid IS NULL
