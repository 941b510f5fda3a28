-- uses: checked_pages
SELECT page_id, url, reason, row_idx, cell, EXISTS (
  SELECT 1 FROM checked_pages later
  WHERE later.url = page.url AND later.reason IS NULL
    AND (later.fetched_at, later.page_id) > (page.fetched_at, page.page_id)) AS healed
FROM checked_pages page WHERE reason IS NOT NULL
