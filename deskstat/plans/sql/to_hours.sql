-- Turnaround in hours of media threads answered within 15 days.
WITH {{report_rows}},
spans AS (SELECT archive_year, thread_key, min(sent_at) AS first_sent, max(sent_at) AS last_sent
          FROM rows WHERE is_media AND thread_key IS NOT NULL GROUP BY archive_year, thread_key)
SELECT archive_year, thread_key, turnaround_seconds / 3600 AS hours
FROM {{turnaround:spans}}
WHERE turnaround_seconds > 0 AND turnaround_seconds < 1296000
