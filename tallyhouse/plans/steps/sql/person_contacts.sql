SELECT person.businessentityid, email.emailaddress AS correo, phone.phonenumber AS telefono, name AS tipotelefono
FROM raw_person person
LEFT JOIN raw_contact email ON email.source_table = 'EmailAddress' AND email.businessentityid = person.businessentityid
LEFT JOIN raw_contact phone ON phone.source_table = 'PersonPhone' AND phone.businessentityid = person.businessentityid
LEFT JOIN raw_lookup phone_type
  ON phone_type.source_table = 'PhoneNumberType' AND phone_type.phonenumbertypeid = phone.phonenumbertypeid
