-- Media threads within 15 days in 29 two-hour bins, empty bins included.
WITH {{report_rows}},
spans AS (
  SELECT archive_year, thread_key, min(sent_at) AS first_sent, max(sent_at) AS last_sent
  FROM rows WHERE thread_key IS NOT NULL AND is_media GROUP BY archive_year, thread_key
),
binned AS (
  SELECT archive_year, CAST(least(turnaround_seconds // 7200, 28) * 2 AS INTEGER) AS hours
  FROM {{turnaround:spans}}
  WHERE turnaround_seconds > 0 AND turnaround_seconds < 1296000 AND turnaround_seconds <= 208800
),
grid AS (
  SELECT y.archive_year, CAST(h.hours AS INTEGER) AS hours
  FROM (SELECT DISTINCT archive_year FROM rows) y CROSS JOIN range(0, 58, 2) h(hours)
)
SELECT g.archive_year, g.hours, CAST(count(b.hours) AS BIGINT) AS queries
FROM grid g LEFT JOIN binned b ON b.archive_year = g.archive_year AND b.hours = g.hours
GROUP BY g.archive_year, g.hours
