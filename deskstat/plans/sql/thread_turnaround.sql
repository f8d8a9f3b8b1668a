-- Weekend-adjusted turnaround of every thread.
WITH {{report_rows}},
spans AS (
  SELECT archive_year, thread_key, min(sent_at) AS first_sent, max(sent_at) AS last_sent
  FROM rows WHERE thread_key IS NOT NULL GROUP BY archive_year, thread_key
)
SELECT archive_year, thread_key, elapsed_seconds, business_days, turnaround_seconds
FROM {{turnaround:spans}}
