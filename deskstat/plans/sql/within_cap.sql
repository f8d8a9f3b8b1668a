-- Threads per turnaround band against the three caps.
WITH {{report_rows}},
spans AS (
  SELECT archive_year, thread_key, min(sent_at) AS first_sent, max(sent_at) AS last_sent
  FROM rows WHERE thread_key IS NOT NULL GROUP BY archive_year, thread_key
)
SELECT archive_year, CAST(count(*) AS BIGINT) AS threads,
       CAST(count(*) FILTER (WHERE turnaround_seconds = 0) AS BIGINT) AS zero,
       CAST(count(*) FILTER (WHERE turnaround_seconds > 0 AND turnaround_seconds < 1296000) AS BIGINT) AS under_15,
       CAST(count(*) FILTER (WHERE turnaround_seconds > 0 AND turnaround_seconds < 2592000) AS BIGINT) AS under_30,
       CAST(count(*) FILTER (WHERE turnaround_seconds > 0 AND turnaround_seconds < 3456000) AS BIGINT) AS under_40
FROM {{turnaround:spans}} GROUP BY archive_year
