-- Answered threads per month of their first final reply, and those reopened by a later inbound message.
WITH {{report_rows}},
marks AS (
  SELECT archive_year, thread_key,
         max(sent_at) FILTER (WHERE NOT is_final_reply AND NOT is_own) AS last_inbound,
         min(sent_at) FILTER (WHERE is_final_reply) AS first_reply_at
  FROM (SELECT r.*, EXISTS (SELECT 1 FROM mail_desks d WHERE contains(r.sender, d.desk_marker)) AS is_own
        FROM rows r)
  WHERE thread_key IS NOT NULL AND sent_at IS NOT NULL
  GROUP BY archive_year, thread_key
),
m AS (
  SELECT archive_year, CAST(month(first_reply_at) AS INTEGER) AS month,
         CAST(count(*) AS BIGINT) AS answered_threads,
         CAST(count(*) FILTER (WHERE last_inbound > first_reply_at) AS BIGINT) AS reopened_threads
  FROM marks WHERE first_reply_at IS NOT NULL
  GROUP BY archive_year, month(first_reply_at)
)
SELECT archive_year, month, answered_threads, reopened_threads,
       CAST(reopened_threads AS DOUBLE) / answered_threads AS reopen_rate
FROM m
