-- uses: survey_answers
SELECT businessentityid,
  (max(fit) FILTER (answer = 'TotalPurchaseYTD'))::DECIMAL(38,9) AS totalcomprasytd,
  (max(fit) FILTER (answer = 'DateFirstPurchase'))::DATE AS primerafechacompra,
  (max(fit) FILTER (answer = 'BirthDate'))::DATE AS fechanacimiento,
  max(fit) FILTER (answer = 'MaritalStatus') AS estadocivil,
  max(fit) FILTER (answer = 'YearlyIncome') AS ingresoanual,
  max(fit) FILTER (answer = 'Gender') AS genero,
  (max(fit) FILTER (answer = 'TotalChildren'))::BIGINT AS totalhijos,
  (max(fit) FILTER (answer = 'NumberChildrenAtHome'))::BIGINT AS numeroninosencasa,
  max(fit) FILTER (answer = 'Education') AS educacion,
  max(fit) FILTER (answer = 'Occupation') AS profesion,
  (max(fit) FILTER (answer = 'HomeOwnerFlag'))::BIGINT AS duenocasa,
  (max(fit) FILTER (answer = 'NumberCarsOwned'))::BIGINT AS numerocarros,
  max(fit) FILTER (answer = 'CommuteDistance') AS distanciatrabajo
FROM raw_person LEFT JOIN (SELECT * FROM survey_answers WHERE source = 'person') USING (businessentityid)
GROUP BY businessentityid
