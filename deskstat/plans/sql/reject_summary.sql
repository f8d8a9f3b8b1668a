-- Rejects per archive and reason, and their share of the archive's mail.
WITH RECURSIVE {{archived}},
totals AS (
  SELECT a.mailbox, a.archive_year, count(*) AS n
  FROM mail m JOIN arch a USING (folder_id) WHERE m.item_class = 43 GROUP BY ALL
)
SELECT j.mailbox, j.archive_year, j.reason, CAST(count(*) AS BIGINT) AS rejects,
       count(*) / any_value(t.n) AS share
FROM judged j JOIN totals t USING (mailbox, archive_year)
WHERE j.reason IS NOT NULL GROUP BY ALL
