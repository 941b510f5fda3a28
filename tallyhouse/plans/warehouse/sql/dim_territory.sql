SELECT territoryid AS territorioid, name AS territorio, countryregioncode AS codigopais, territorygroup AS grupo,
  salesytd AS ventasytd, saleslastyear AS ventasultimoano, costytd AS costoytd, costlastyear AS costoultimoano
FROM raw_lookup
WHERE source_table = 'SalesTerritory'
