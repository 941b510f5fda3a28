-- By brute force.
WITH RECURSIVE contacts AS (
  SELECT businessentityid AS id, source_table, CASE source_table
    WHEN 'EmailAddress' THEN lower(trim(emailaddress, ' '))
    WHEN 'PersonPhone' THEN regexp_replace(phonenumber, '[^0-9]', '', 'g') END AS value
  FROM raw_contact SEMI JOIN raw_person USING (businessentityid) WHERE value <> ''
), links AS (
  SELECT DISTINCT a.id AS near, b.id AS far FROM contacts a JOIN contacts b USING (source_table, value)
), reached AS (
  SELECT businessentityid, businessentityid AS member FROM raw_person
  UNION
  SELECT businessentityid, far FROM reached JOIN links ON member = near
)
SELECT businessentityid, min(member) AS group_id, count(*) AS group_size FROM reached GROUP BY 1
