-- Per-area workload of every mailbox archive from extracted raw items.
WITH RECURSIVE {{archived}},
counts AS (
  SELECT mailbox, archive_year, area, CAST(count(*) AS BIGINT) AS queries
  FROM mrows WHERE is_final_reply AND NOT is_direct_reply AND NOT is_media
  GROUP BY mailbox, archive_year, area
),
spans AS (
  SELECT mailbox, archive_year, area, thread_key, min(sent_at) AS first_sent, max(sent_at) AS last_sent
  FROM mrows WHERE thread_key IS NOT NULL AND NOT is_direct_reply
  GROUP BY mailbox, archive_year, area, thread_key
),
m AS (
  SELECT mailbox, archive_year, area, avg(turnaround_seconds) AS avg_seconds
  FROM {{turnaround:spans}}
  WHERE turnaround_seconds > 0 AND turnaround_seconds < 3456000
  GROUP BY mailbox, archive_year, area
)
SELECT c.mailbox, c.archive_year, c.area, c.queries, m.avg_seconds,
  left(printf('%d days %02d:%02d:%02d', CAST(floor(avg_seconds) AS BIGINT) // 86400,
              (CAST(floor(avg_seconds) AS BIGINT) % 86400) // 3600,
              (CAST(floor(avg_seconds) AS BIGINT) % 3600) // 60,
              CAST(floor(avg_seconds) AS BIGINT) % 60), 9) || ' hours' AS avg_label
FROM counts c JOIN m USING (mailbox, archive_year, area)
