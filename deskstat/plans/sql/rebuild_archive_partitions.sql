-- Messages and rejects per mailbox archive after a rebuild.
WITH RECURSIVE {{archived}},
m AS (SELECT mailbox, archive_year, count(*) AS messages FROM accepted GROUP BY ALL),
r AS (SELECT mailbox, archive_year, count(*) AS rejects FROM judged WHERE reason IS NOT NULL GROUP BY ALL)
SELECT coalesce(m.mailbox, r.mailbox) AS mailbox, coalesce(m.archive_year, r.archive_year) AS archive_year,
  CAST(coalesce(m.messages, 0) AS BIGINT) AS messages, CAST(coalesce(r.rejects, 0) AS BIGINT) AS rejects
FROM m FULL OUTER JOIN r ON m.mailbox = r.mailbox AND m.archive_year = r.archive_year
