-- By brute force.
WITH lines AS (
  SELECT *, trim(regexp_replace(lower(addressline1), '\s+', ' ', 'g'), ' ') AS line FROM raw_address
), shingled AS (
  SELECT *, list_distinct(list_transform(range(1, length(line) - 1), lambda i: line[i:i + 2])) AS grams
  FROM lines WHERE length(line) >= 3
), compared AS (
  SELECT a.addressid AS address_a, b.addressid AS address_b, len(list_intersect(a.grams, b.grams)) AS shared,
    len(list_distinct(a.grams || b.grams)) AS either
  FROM shingled a JOIN shingled b USING (stateprovinceid, city) WHERE a.addressid < b.addressid
)
SELECT address_a, address_b, shared / either AS similarity FROM compared WHERE 10 * shared >= 7 * either
