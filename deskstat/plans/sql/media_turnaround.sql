-- Uncapped turnaround of every media thread.
WITH {{report_rows}},
spans AS (
  SELECT archive_year, thread_key, min(sent_at) AS first_sent, max(sent_at) AS last_sent
  FROM rows WHERE thread_key IS NOT NULL AND is_media GROUP BY archive_year, thread_key
)
SELECT archive_year, thread_key, turnaround_seconds,
  printf('%d days %02d:%02d:%02d', turnaround_seconds // 86400, (turnaround_seconds % 86400) // 3600,
         (turnaround_seconds % 3600) // 60, turnaround_seconds % 60) AS turnaround_text
FROM {{turnaround:spans}}
