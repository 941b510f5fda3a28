-- By brute force.
-- uses: checked_records
WITH employees AS (
  SELECT try_cast(texts[1] AS BIGINT) AS businessentityid, try(from_base64(nullif(texts[4], ''))) AS organizationnode,
    try_cast(texts[10] AS DATE) AS hiredate, try_cast(texts[12] AS BIGINT) AS vacationhours, hex(organizationnode) AS path
  FROM checked_records WHERE feed = 'full' AND source_table = 'Employee' AND reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY businessentityid ORDER BY file_id DESC, record_no DESC) = 1
)
SELECT boss.businessentityid, boss.organizationnode, boss.hiredate,
  count(*) FILTER (length(staff.path) = length(boss.path) + 4) AS n_direct, count(staff.path) AS n_under,
  coalesce(sum(staff.vacationhours), 0)::BIGINT AS vacation_hours_under
FROM employees boss LEFT JOIN employees staff ON starts_with(staff.path, boss.path) AND staff.path <> boss.path
GROUP BY 1, 2, 3
