-- uses: dim_person
SELECT customerid AS clienteid, dim_person.*
FROM raw_customer LEFT JOIN dim_person ON personid = personaid
WHERE personid IS NOT NULL
