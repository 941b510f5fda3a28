SELECT territoryid, count(*) AS n_accounts, count(personid) AS n_with_person, count(storeid) AS n_with_store
FROM raw_customer GROUP BY territoryid
