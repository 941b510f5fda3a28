-- uses: dim_person
SELECT businessentityid AS vendedorid, dim_person.*
FROM raw_lookup LEFT JOIN dim_person ON businessentityid = personaid
WHERE source_table = 'SalesPerson'
