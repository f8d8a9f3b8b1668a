-- Threads per mail domain of their first message from outside the desk, and those answered.
WITH RECURSIVE {{archived}},
sent AS (
  SELECT r.*, EXISTS (SELECT 1 FROM mail_desks d
                      WHERE d.mailbox = r.mailbox AND contains(r.sender, d.desk_marker)) AS is_own
  FROM mrows r WHERE thread_key IS NOT NULL
),
asked AS (
  SELECT *, lower(trim(sender)) AS requester FROM sent WHERE NOT is_own
  QUALIFY row_number() OVER (PARTITION BY mailbox, thread_key ORDER BY sent_at, message_id) = 1
),
replies AS (
  SELECT a.mailbox, a.archive_year, a.requester,
         CASE WHEN contains(a.requester, '@') THEN string_split(a.requester, '@')[-1] END AS domain,
         count(*) FILTER (WHERE s.is_final_reply) > 0 AS answered,
         count(*) FILTER (WHERE s.is_final_reply AND s.is_direct_reply) > 0 AS direct
  FROM asked a LEFT JOIN sent s
    ON s.mailbox = a.mailbox AND s.thread_key = a.thread_key AND s.sent_at >= a.sent_at
  GROUP BY a.mailbox, a.thread_key, a.archive_year, a.requester
)
SELECT mailbox, archive_year, domain, count(*) AS queries, count(DISTINCT requester) AS requesters,
       count(*) FILTER (WHERE answered) AS answered, count(*) FILTER (WHERE direct) AS direct
FROM replies GROUP BY mailbox, archive_year, domain
