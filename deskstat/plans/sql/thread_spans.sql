-- First and last time and size of every thread.
WITH {{report_rows}}
SELECT archive_year, thread_key, min(sent_at) AS first_sent, max(sent_at) AS last_sent,
       CAST(count(*) AS BIGINT) AS messages
FROM rows WHERE thread_key IS NOT NULL GROUP BY archive_year, thread_key
