-- uses: raw_zone_load
SELECT texts[1]::BIGINT AS productid, texts[2] AS name, texts[3] AS productnumber, texts[4]::BOOLEAN AS makeflag,
  texts[5]::BOOLEAN AS finishedgoodsflag, texts[6] AS color, texts[7]::BIGINT AS safetystocklevel,
  texts[8]::BIGINT AS reorderpoint, texts[9]::DECIMAL(38,9) AS standardcost, texts[10]::DECIMAL(38,9) AS listprice,
  texts[11] AS size, texts[12] AS sizeunitmeasurecode, texts[13] AS weightunitmeasurecode,
  nullif(texts[14], '')::DECIMAL(38,9) AS weight, texts[15]::BIGINT AS daystomanufacture, texts[16] AS productline,
  texts[17] AS class, texts[18] AS style, nullif(texts[19], '')::BIGINT AS productsubcategoryid,
  nullif(texts[20], '')::BIGINT AS productmodelid, texts[21]::TIMESTAMP AS sellstartdate,
  nullif(texts[22], '')::TIMESTAMP AS sellenddate, nullif(texts[23], '')::TIMESTAMP AS discontinueddate,
  texts[24] AS rowguid, texts[25] AS modifieddate
FROM checked_records WHERE source_table = 'Product' AND feed = 'full'
  AND (SELECT replaced FROM raw_zone_load WHERE source_table = 'Product')
UNION ALL SELECT * FROM raw_product WHERE NOT (SELECT replaced FROM raw_zone_load WHERE source_table = 'Product')
