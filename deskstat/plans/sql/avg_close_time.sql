-- Mean turnaround of regular-scope threads closed within 30 days.
WITH {{report_rows}},
spans AS (
  SELECT archive_year, thread_key, min(sent_at) AS first_sent, max(sent_at) AS last_sent
  FROM rows WHERE thread_key IS NOT NULL AND regular GROUP BY archive_year, thread_key
),
kept AS (
  SELECT archive_year, turnaround_seconds FROM {{turnaround:spans}}
  WHERE turnaround_seconds > 0 AND turnaround_seconds < 2592000
),
years AS (SELECT DISTINCT archive_year FROM rows),
m AS (
  SELECT y.archive_year, CAST(count(k.turnaround_seconds) AS BIGINT) AS threads,
         CAST(floor(avg(k.turnaround_seconds)) AS BIGINT) AS avg_seconds
  FROM years y LEFT JOIN kept k USING (archive_year) GROUP BY y.archive_year
)
SELECT archive_year, threads, avg_seconds,
  CASE WHEN avg_seconds IS NOT NULL THEN
    left(printf('%d days %02d:%02d:%02d', avg_seconds // 86400, (avg_seconds % 86400) // 3600,
                (avg_seconds % 3600) // 60, avg_seconds % 60), 9) || ' hours' END AS avg_label
FROM m
