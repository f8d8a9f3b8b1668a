-- Threads that start and stop waiting for the desk's reply each day, and those still waiting.
WITH RECURSIVE {{archived}},
sent AS (
  SELECT r.*, EXISTS (SELECT 1 FROM mail_desks d
                      WHERE d.mailbox = r.mailbox AND contains(r.sender, d.desk_marker)) AS is_own
  FROM mrows r WHERE thread_key IS NOT NULL
),
steps AS (
  SELECT mailbox, CAST(sent_at AS DATE) AS day, is_final_reply,
         coalesce(lag(is_final_reply) OVER (PARTITION BY mailbox, thread_key
                                            ORDER BY sent_at, is_final_reply), true) AS after_reply
  FROM sent WHERE NOT is_own OR is_final_reply
),
changes AS (
  SELECT mailbox, day, count(*) FILTER (WHERE NOT is_final_reply AND after_reply) AS started,
         count(*) FILTER (WHERE is_final_reply AND NOT after_reply) AS ended
  FROM steps GROUP BY mailbox, day
),
calendar AS (
  SELECT mailbox, CAST(unnest(generate_series(CAST(min(sent_at) AS DATE), CAST(max(sent_at) AS DATE),
                                              INTERVAL 1 DAY)) AS DATE) AS day
  FROM sent GROUP BY mailbox
)
SELECT mailbox, day, coalesce(started, 0) AS started, coalesce(ended, 0) AS ended,
       CAST(sum(coalesce(started, 0) - coalesce(ended, 0)) OVER (PARTITION BY mailbox ORDER BY day) AS BIGINT)
         AS waiting
FROM calendar LEFT JOIN changes USING (mailbox, day)
