-- Monday-to-Friday dates between each thread's first and last dates.
WITH {{report_rows}},
spans AS (
  SELECT archive_year, thread_key, min(sent_at) AS first_sent, max(sent_at) AS last_sent
  FROM rows WHERE thread_key IS NOT NULL GROUP BY archive_year, thread_key
)
SELECT archive_year, thread_key, CAST(first_sent AS DATE) AS first_date,
       CAST(last_sent AS DATE) AS last_date, business_days
FROM {{turnaround:spans}}
