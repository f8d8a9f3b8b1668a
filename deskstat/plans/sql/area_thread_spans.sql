-- Spans and turnaround per (area, thread) over non-direct rows.
WITH {{report_rows}},
spans AS (
  SELECT archive_year, area, thread_key, min(sent_at) AS first_sent, max(sent_at) AS last_sent
  FROM rows WHERE thread_key IS NOT NULL AND NOT is_direct_reply
  GROUP BY archive_year, area, thread_key
)
SELECT archive_year, area, thread_key, first_sent, last_sent, turnaround_seconds
FROM {{turnaround:spans}}
