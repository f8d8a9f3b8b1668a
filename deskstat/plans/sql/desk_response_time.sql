-- Weekend-adjusted time from a thread's first inbound message to its first final reply, per reply area.
WITH {{report_rows}},
timed AS (SELECT r.*, EXISTS (SELECT 1 FROM mail_desks d WHERE contains(r.sender, d.desk_marker)) AS is_own
  FROM rows r WHERE thread_key IS NOT NULL AND sent_at IS NOT NULL),
marks AS (
  SELECT archive_year, thread_key,
         min(sent_at) FILTER (WHERE NOT is_final_reply AND NOT is_own) AS first_sent,
         min(sent_at) FILTER (WHERE is_final_reply) AS last_sent
  FROM timed GROUP BY archive_year, thread_key
),
reply_area AS (
  SELECT m.archive_year, m.thread_key, min(t.area) AS area
  FROM marks m JOIN timed t
    ON t.archive_year = m.archive_year AND t.thread_key = m.thread_key
   AND t.is_final_reply AND t.sent_at = m.last_sent
  GROUP BY m.archive_year, m.thread_key
),
opened AS (
  SELECT s.archive_year, a.area, s.turnaround_seconds
  FROM {{turnaround:marks}} s
  JOIN reply_area a ON a.archive_year = s.archive_year AND a.thread_key = s.thread_key
  WHERE s.last_sent IS NOT NULL AND s.first_sent <= s.last_sent
),
m AS (
  SELECT archive_year, area, CAST(count(*) AS BIGINT) AS threads,
         CAST(floor(avg(turnaround_seconds)) AS BIGINT) AS avg_seconds,
         CAST(count(*) FILTER (WHERE turnaround_seconds <= 86400) AS BIGINT) AS within_one_day
  FROM opened GROUP BY archive_year, area
)
SELECT archive_year, area, threads, avg_seconds, within_one_day,
  CASE WHEN avg_seconds IS NOT NULL THEN
    left(printf('%d days %02d:%02d:%02d', avg_seconds // 86400, (avg_seconds % 86400) // 3600,
                (avg_seconds % 3600) // 60, avg_seconds % 60), 9) || ' hours' END AS avg_label
FROM m
