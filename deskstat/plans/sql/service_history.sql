-- Yearly load and speed of each desk over staged message files and extracted raw items.
WITH RECURSIVE {{archived}},
{{report_rows}},
exported AS (
  SELECT mailbox, archive_year, sent_at, thread_key, is_final_reply, regular FROM mrows
),
staged AS (
  SELECT string_split(folder_path, '\')[3] AS mailbox, archive_year, sent_at, thread_key, is_final_reply, regular
  FROM (SELECT DISTINCT * FROM rows)
),
both_sources AS (
  SELECT * FROM exported
  UNION ALL
  SELECT * FROM staged s
  WHERE s.mailbox <> '' AND NOT EXISTS (
    SELECT 1 FROM exported e WHERE e.mailbox = s.mailbox AND e.archive_year = s.archive_year)
),
totals AS (
  SELECT mailbox, archive_year, count(*) AS messages, count(*) FILTER (WHERE is_final_reply) AS final_replies,
         count(DISTINCT thread_key) AS queries
  FROM both_sources GROUP BY mailbox, archive_year
),
carried AS (
  SELECT b.mailbox, b.archive_year, count(DISTINCT b.thread_key) AS carried_over
  FROM both_sources b
  JOIN (SELECT mailbox, thread_key, min(archive_year) AS first_year FROM both_sources GROUP BY ALL) f
    ON f.mailbox = b.mailbox AND f.thread_key = b.thread_key AND f.first_year < b.archive_year
  GROUP BY b.mailbox, b.archive_year
),
spans AS (
  SELECT mailbox, archive_year, thread_key, min(sent_at) AS first_sent, max(sent_at) AS last_sent
  FROM both_sources WHERE thread_key IS NOT NULL AND regular GROUP BY mailbox, archive_year, thread_key
),
closed AS (
  SELECT mailbox, archive_year, CAST(floor(avg(turnaround_seconds)) AS BIGINT) AS avg_close_seconds
  FROM {{turnaround:spans}}
  WHERE turnaround_seconds > 0 AND turnaround_seconds < 2592000
  GROUP BY mailbox, archive_year
)
SELECT t.mailbox, t.archive_year, t.messages, t.final_replies, t.queries,
       coalesce(c.carried_over, 0) AS carried_over, t.queries - p.queries AS queries_change, s.avg_close_seconds
FROM totals t
LEFT JOIN carried c USING (mailbox, archive_year)
LEFT JOIN closed s USING (mailbox, archive_year)
LEFT JOIN totals p ON p.mailbox = t.mailbox AND p.archive_year = t.archive_year - 1
