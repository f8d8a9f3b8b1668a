-- Regular-scope threads of 30 days or more.
WITH {{report_rows}},
spans AS (
  SELECT archive_year, thread_key, min(sent_at) AS first_sent, max(sent_at) AS last_sent
  FROM rows WHERE thread_key IS NOT NULL AND regular GROUP BY archive_year, thread_key
)
SELECT archive_year, thread_key, first_sent, last_sent, turnaround_seconds
FROM {{turnaround:spans}} WHERE turnaround_seconds >= 2592000
