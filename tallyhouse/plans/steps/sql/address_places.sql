SELECT addressid, addressline1 AS direcccion1, addressline2 AS direccion2, city AS ciudad, province.name AS provincia,
  postalcode AS codigopostal, country.name AS pais
FROM raw_address address
LEFT JOIN raw_lookup province
  ON province.source_table = 'StateProvince' AND province.stateprovinceid = address.stateprovinceid
LEFT JOIN raw_lookup country
  ON country.source_table = 'CountryRegion' AND country.countryregioncode = province.countryregioncode
