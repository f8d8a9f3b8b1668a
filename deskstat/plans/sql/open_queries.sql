-- Threads with mail from outside the desk after its last final reply.
WITH RECURSIVE {{archived}},
sent AS (
  SELECT r.*, EXISTS (SELECT 1 FROM mail_desks d
                      WHERE d.mailbox = r.mailbox AND contains(r.sender, d.desk_marker)) AS is_own,
         max(sent_at) FILTER (WHERE is_final_reply) OVER (PARTITION BY mailbox, thread_key) AS replied_at,
         max(sent_at) OVER (PARTITION BY mailbox) AS latest
  FROM mrows r WHERE thread_key IS NOT NULL
),
unanswered AS (
  SELECT *, count(*) OVER (PARTITION BY mailbox, thread_key) AS unanswered,
         row_number() OVER (PARTITION BY mailbox, thread_key ORDER BY sent_at, message_id) AS place
  FROM sent WHERE NOT is_own AND (replied_at IS NULL OR sent_at > replied_at)
)
SELECT mailbox, thread_key, archive_year, area, sent_at AS waiting_since, unanswered,
       CAST((SELECT count(*) FROM range(CAST(sent_at AS DATE), CAST(latest AS DATE), INTERVAL 1 DAY) t(d)
             WHERE isodow(d) < 6) AS INTEGER) AS waiting_days
FROM unanswered WHERE place = 1
