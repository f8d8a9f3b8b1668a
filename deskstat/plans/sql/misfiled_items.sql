-- Archived items per sent year, and how many were exported late.
WITH RECURSIVE {{archived}}
SELECT a.mailbox, a.archive_year, CAST(year(m.sent_at) AS INTEGER) AS sent_year,
  CAST(count(*) AS BIGINT) AS items,
  CAST(count(*) FILTER (WHERE epoch(m.exported_at) - epoch(m.sent_at) > 2592000) AS BIGINT) AS late_items
FROM mail m JOIN arch a USING (folder_id)
WHERE m.sent_at IS NOT NULL
GROUP BY ALL
