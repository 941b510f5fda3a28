-- uses: person_answers
WITH links AS (
  SELECT * FROM raw_contact WHERE source_table = 'BusinessEntityAddress'
  QUALIFY row_number() OVER (PARTITION BY businessentityid
    ORDER BY modifieddate DESC, addressid DESC NULLS LAST, addresstypeid DESC NULLS LAST) = 1
)
SELECT person.businessentityid AS personaid,
  concat(title, ' ', firstname, ' ', middlename, ' ', lastname) AS nombrecompleto,
  title AS abreviatura, firstname AS primernombre, middlename AS segundonombre, lastname AS apellidopaterno,
  suffix AS sufijo, phone.phonenumber AS telefono, phone_type.name AS tipotelefono, email.emailaddress AS correo,
  emailpromotion AS correomarketing, address_type.name AS tipodireccion, addressline1 AS direcccion1,
  addressline2 AS direccion2, city AS ciudad, province.name AS provincia, postalcode AS codigopostal,
  country.name AS pais, answers.* EXCLUDE (businessentityid)
FROM raw_person person
JOIN person_answers answers ON answers.businessentityid = person.businessentityid
LEFT JOIN links ON links.businessentityid = person.businessentityid
LEFT JOIN raw_address address ON address.addressid = links.addressid
LEFT JOIN raw_lookup address_type
  ON address_type.source_table = 'AddressType' AND address_type.addresstypeid = links.addresstypeid
LEFT JOIN raw_lookup province
  ON province.source_table = 'StateProvince' AND province.stateprovinceid = address.stateprovinceid
LEFT JOIN raw_lookup country
  ON country.source_table = 'CountryRegion' AND country.countryregioncode = province.countryregioncode
LEFT JOIN raw_contact email ON email.source_table = 'EmailAddress' AND email.businessentityid = person.businessentityid
LEFT JOIN raw_contact phone ON phone.source_table = 'PersonPhone' AND phone.businessentityid = person.businessentityid
LEFT JOIN raw_lookup phone_type
  ON phone_type.source_table = 'PhoneNumberType' AND phone_type.phonenumbertypeid = phone.phonenumbertypeid
