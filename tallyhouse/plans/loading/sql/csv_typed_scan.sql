-- uses: checked_records
SELECT file_id, record_no,
  try_cast(texts[1] AS BIGINT) AS salesorderid, try_cast(texts[2] AS BIGINT) AS revisionnumber,
  try_cast(texts[3] AS TIMESTAMP) AS orderdate, try_cast(texts[4] AS TIMESTAMP) AS duedate,
  try_cast(texts[5] AS TIMESTAMP) AS shipdate, try_cast(texts[6] AS BIGINT) AS status,
  try_cast(texts[7] AS BOOLEAN) AS onlineorderflag, texts[8] AS salesordernumber,
  texts[9] AS purchaseordernumber, texts[10] AS accountnumber,
  try_cast(texts[11] AS BIGINT) AS customerid, try_cast(texts[12] AS BIGINT) AS salespersonid,
  try_cast(texts[13] AS BIGINT) AS territoryid, try_cast(texts[14] AS BIGINT) AS billtoaddressid,
  try_cast(texts[15] AS BIGINT) AS shiptoaddressid, try_cast(texts[16] AS BIGINT) AS shipmethodid,
  try_cast(texts[17] AS BIGINT) AS creditcardid, texts[18] AS creditcardapprovalcode,
  try_cast(texts[19] AS BIGINT) AS currencyrateid, try_cast(texts[20] AS DECIMAL(38,9)) AS subtotal,
  try_cast(texts[21] AS DECIMAL(38,9)) AS taxamt, try_cast(texts[22] AS DECIMAL(38,9)) AS freight,
  try_cast(texts[23] AS DECIMAL(38,9)) AS totaldue, texts[24] AS comment,
  texts[25] AS rowguid, texts[26] AS modifieddate
FROM checked_records
WHERE source_table = 'SalesOrderHeader' AND reason IS NULL
