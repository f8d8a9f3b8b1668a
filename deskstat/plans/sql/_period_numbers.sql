counted AS (
  SELECT mailbox, archive_year, first_month, last_month,
    count(*) AS emails,
    count(DISTINCT ticket_id) AS distinct_tickets,
    max(CASE WHEN ticket_id IS NULL THEN 1 ELSE 0 END) AS no_id,
    coalesce(count(DISTINCT thread_key) FILTER (WHERE is_media), 0) AS media_queries,
    count(*) FILTER (WHERE is_final_reply) AS final_reply_messages,
    count(*) FILTER (WHERE is_final_reply AND is_direct_reply) AS direct_replies,
    count(DISTINCT ticket_id) FILTER (WHERE is_final_reply AND is_crm)
      + coalesce(max(CASE WHEN ticket_id IS NULL THEN 1 ELSE 0 END) FILTER (WHERE is_final_reply AND is_crm), 0)
      AS crm_queries
  FROM in_period GROUP BY ALL
),
followed AS (
  SELECT mailbox, archive_year, first_month, last_month, sum(n - 1) AS follow_ups
  FROM (SELECT mailbox, archive_year, first_month, last_month, count(*) AS n FROM in_period
        WHERE is_final_reply AND recipients IS NOT NULL
        GROUP BY mailbox, archive_year, first_month, last_month, recipients, ticket_id)
  GROUP BY ALL
),
period_spans AS (
  SELECT mailbox, archive_year, first_month, last_month, thread_key, min(sent_at) AS first_sent, max(sent_at) AS last_sent
  FROM in_period WHERE thread_key IS NOT NULL AND regular GROUP BY ALL
),
closed AS (
  SELECT mailbox, archive_year, first_month, last_month, CAST(floor(avg(turnaround_seconds)) AS BIGINT) AS avg_close_seconds
  FROM {{turnaround:period_spans}}
  WHERE turnaround_seconds > 0 AND turnaround_seconds < 2592000
  GROUP BY ALL
),
numbers AS (
  SELECT c.* EXCLUDE (no_id), distinct_tickets + no_id AS distinct_queries,
    final_reply_messages + media_queries AS final_replies, coalesce(follow_ups, 0) AS follow_ups, avg_close_seconds
  FROM counted c LEFT JOIN followed USING (mailbox, archive_year, first_month, last_month)
  LEFT JOIN closed USING (mailbox, archive_year, first_month, last_month)
)
