-- Time from each of the desk's handovers to the next colleague's message in the thread.
WITH RECURSIVE {{archived}},
sent AS (
  SELECT r.*, EXISTS (SELECT 1 FROM mail_desks d
                      WHERE d.mailbox = r.mailbox AND contains(r.sender, d.desk_marker)) AS is_own,
         EXISTS (SELECT 1 FROM mail m JOIN address_book b ON b.entry_id = m.sender_entry_id
                 WHERE m.message_id = r.message_id) AS in_directory
  FROM mrows r WHERE thread_key IS NOT NULL
),
answers AS (
  SELECT DISTINCT mailbox, thread_key, sent_at AS answered_at FROM sent WHERE NOT is_own AND in_directory
),
handed AS (
  SELECT h.message_id, h.mailbox, h.archive_year, h.area, h.sent_at AS first_sent,
         min(a.answered_at) AS last_sent
  FROM sent h LEFT JOIN answers a
    ON a.mailbox = h.mailbox AND a.thread_key = h.thread_key AND a.answered_at > h.sent_at
  WHERE h.is_own AND NOT h.is_final_reply
  GROUP BY ALL
)
SELECT mailbox, archive_year, area, count(*) AS handovers, count(last_sent) AS answered,
       avg(turnaround_seconds) FILTER (WHERE last_sent IS NOT NULL) AS avg_seconds
FROM {{turnaround:handed}}
GROUP BY mailbox, archive_year, area
