-- uses: checked_records
SELECT file_id, record_no, try_cast(texts[1] AS BIGINT) AS businessentityid, texts[2] AS persontype,
  try_cast(texts[3] AS BOOLEAN) AS namestyle, texts[4] AS title, texts[5] AS firstname,
  texts[6] AS middlename, texts[7] AS lastname, texts[8] AS suffix,
  try_cast(texts[9] AS BIGINT) AS emailpromotion, texts[10] AS additionalcontactinfo,
  texts[11] AS demographics, texts[12] AS rowguid, texts[13] AS modifieddate
FROM checked_records
WHERE source_table = 'Person' AND reason IS NULL
