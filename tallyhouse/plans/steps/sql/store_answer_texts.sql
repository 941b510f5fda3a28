-- uses: survey_answers
SELECT businessentityid,
  max(value) FILTER (answer = 'AnnualSales') AS ventasanuales,
  max(value) FILTER (answer = 'AnnualRevenue') AS ingresosanuales,
  max(value) FILTER (answer = 'BankName') AS banco,
  max(value) FILTER (answer = 'BusinessType') AS tiponegocio,
  max(value) FILTER (answer = 'YearOpened') AS anoapertura,
  max(value) FILTER (answer = 'Specialty') AS especialidad,
  max(value) FILTER (answer = 'SquareFeet') AS metroscuadrados,
  max(value) FILTER (answer = 'Brands') AS marcas,
  max(value) FILTER (answer = 'Internet') AS internet,
  max(value) FILTER (answer = 'NumberEmployees') AS numeroempleados
FROM raw_store LEFT JOIN (SELECT * FROM survey_answers WHERE source = 'store') USING (businessentityid)
GROUP BY businessentityid
