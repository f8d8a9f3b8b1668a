-- Mean turnaround per area of non-direct threads within 40 days.
WITH {{report_rows}},
spans AS (
  SELECT archive_year, area, thread_key, min(sent_at) AS first_sent, max(sent_at) AS last_sent
  FROM rows WHERE thread_key IS NOT NULL AND NOT is_direct_reply
  GROUP BY archive_year, area, thread_key
),
m AS (
  SELECT archive_year, area, CAST(count(*) AS BIGINT) AS threads,
         avg(turnaround_seconds) AS avg_seconds
  FROM {{turnaround:spans}}
  WHERE turnaround_seconds > 0 AND turnaround_seconds < 3456000
  GROUP BY archive_year, area
)
SELECT archive_year, area, threads, avg_seconds,
  left(printf('%d days %02d:%02d:%02d', CAST(floor(avg_seconds) AS BIGINT) // 86400,
              (CAST(floor(avg_seconds) AS BIGINT) % 86400) // 3600,
              (CAST(floor(avg_seconds) AS BIGINT) % 3600) // 60,
              CAST(floor(avg_seconds) AS BIGINT) % 60), 9) || ' hours' AS avg_label
FROM m
