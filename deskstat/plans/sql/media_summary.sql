-- Summary of media thread turnaround within 15 days.
WITH {{report_rows}},
spans AS (
  SELECT archive_year, thread_key, min(sent_at) AS first_sent, max(sent_at) AS last_sent
  FROM rows WHERE thread_key IS NOT NULL AND is_media GROUP BY archive_year, thread_key
),
kept AS (
  SELECT archive_year, CAST(turnaround_seconds AS DOUBLE) AS t FROM {{turnaround:spans}}
  WHERE turnaround_seconds > 0 AND turnaround_seconds < 1296000
)
SELECT archive_year, avg(t) AS mean_seconds, stddev_samp(t) AS std_seconds, min(t) AS min_seconds,
       quantile_cont(t, 0.25) AS p25_seconds, quantile_cont(t, 0.5) AS p50_seconds,
       quantile_cont(t, 0.75) AS p75_seconds, max(t) AS max_seconds
FROM kept GROUP BY archive_year
