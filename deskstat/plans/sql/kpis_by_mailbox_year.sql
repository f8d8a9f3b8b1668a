-- Headline numbers per mailbox archive from extracted raw items.
WITH RECURSIVE {{archived}},
k AS (
  SELECT mailbox, archive_year,
    count(*) AS emails,
    count(DISTINCT ticket_id) AS distinct_tickets,
    max(CASE WHEN ticket_id IS NULL THEN 1 ELSE 0 END) AS no_id,
    coalesce(count(DISTINCT thread_key) FILTER (WHERE is_media), 0) AS media_queries,
    count(*) FILTER (WHERE is_final_reply) AS final_reply_messages,
    count(*) FILTER (WHERE is_final_reply AND is_direct_reply) AS direct_replies,
    count(DISTINCT ticket_id) FILTER (WHERE is_final_reply AND is_crm)
      + coalesce(max(CASE WHEN ticket_id IS NULL THEN 1 ELSE 0 END) FILTER (WHERE is_final_reply AND is_crm), 0)
      AS crm_queries
  FROM mrows GROUP BY mailbox, archive_year
),
groups AS (
  SELECT mailbox, archive_year, count(*) AS n FROM mrows
  WHERE is_final_reply AND recipients IS NOT NULL
  GROUP BY mailbox, archive_year, recipients, ticket_id
),
f AS (
  SELECT mailbox, archive_year, sum(n - 1) AS follow_ups FROM groups GROUP BY mailbox, archive_year
),
spans AS (
  SELECT mailbox, archive_year, thread_key, min(sent_at) AS first_sent, max(sent_at) AS last_sent
  FROM mrows WHERE thread_key IS NOT NULL AND regular GROUP BY mailbox, archive_year, thread_key
),
c AS (
  SELECT mailbox, archive_year, CAST(floor(avg(turnaround_seconds)) AS BIGINT) AS avg_close_seconds
  FROM {{turnaround:spans}}
  WHERE turnaround_seconds > 0 AND turnaround_seconds < 2592000
  GROUP BY mailbox, archive_year
)
SELECT k.mailbox, k.archive_year,
  CAST(emails AS BIGINT) AS emails,
  CAST(distinct_tickets + no_id AS BIGINT) AS distinct_queries,
  CAST(distinct_tickets AS BIGINT) AS distinct_tickets,
  CAST(media_queries AS BIGINT) AS media_queries,
  CAST(final_reply_messages AS BIGINT) AS final_reply_messages,
  CAST(final_reply_messages + media_queries AS BIGINT) AS final_replies,
  CAST(direct_replies AS BIGINT) AS direct_replies,
  CAST(crm_queries AS BIGINT) AS crm_queries,
  CAST(coalesce(f.follow_ups, 0) AS BIGINT) AS follow_ups,
  c.avg_close_seconds
FROM k LEFT JOIN f USING (mailbox, archive_year) LEFT JOIN c USING (mailbox, archive_year)
