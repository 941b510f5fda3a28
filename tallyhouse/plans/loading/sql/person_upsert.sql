-- uses: csv_quoted_newlines
WITH changes AS (
  SELECT * EXCLUDE (file_id, record_no) FROM csv_quoted_newlines
  WHERE file_id IN (SELECT file_id FROM csv_files WHERE feed = 'delta')
  QUALIFY row_number() OVER (
    PARTITION BY businessentityid ORDER BY modifieddate DESC, file_id DESC, record_no DESC) = 1
), applied AS (
  SELECT c.*, CASE WHEN p.businessentityid IS NULL THEN 'inserted' ELSE 'updated' END AS action,
    list_filter([
      CASE WHEN c.persontype IS DISTINCT FROM p.persontype THEN 'persontype' END,
      CASE WHEN c.namestyle IS DISTINCT FROM p.namestyle THEN 'namestyle' END,
      CASE WHEN c.title IS DISTINCT FROM p.title THEN 'title' END,
      CASE WHEN c.firstname IS DISTINCT FROM p.firstname THEN 'firstname' END,
      CASE WHEN c.middlename IS DISTINCT FROM p.middlename THEN 'middlename' END,
      CASE WHEN c.lastname IS DISTINCT FROM p.lastname THEN 'lastname' END,
      CASE WHEN c.suffix IS DISTINCT FROM p.suffix THEN 'suffix' END,
      CASE WHEN c.emailpromotion IS DISTINCT FROM p.emailpromotion THEN 'emailpromotion' END,
      CASE WHEN c.additionalcontactinfo IS DISTINCT FROM p.additionalcontactinfo THEN 'additionalcontactinfo' END,
      CASE WHEN c.demographics IS DISTINCT FROM p.demographics THEN 'demographics' END,
      CASE WHEN c.rowguid IS DISTINCT FROM p.rowguid THEN 'rowguid' END
    ], lambda name: name IS NOT NULL AND p.businessentityid IS NOT NULL) AS changed_columns
  FROM changes c LEFT JOIN raw_person p ON p.businessentityid = c.businessentityid
  WHERE p.businessentityid IS NULL OR c.modifieddate > p.modifieddate
)
SELECT * FROM applied
UNION ALL BY NAME
SELECT *, 'kept' AS action, []::VARCHAR[] AS changed_columns FROM raw_person ANTI JOIN applied USING (businessentityid)
