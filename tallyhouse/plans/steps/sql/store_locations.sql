-- uses: address_history, address_places
SELECT businessentityid, name, addressid, ciudad, pais
FROM raw_store
LEFT JOIN (SELECT * FROM address_history WHERE is_current) USING (businessentityid)
LEFT JOIN address_places USING (addressid)
