-- Numbers of each archive after every month whose export touched it, from all messages exported so far.
WITH RECURSIVE {{archived}},
dated AS (
  SELECT m.*, CAST(date_trunc('month', exported_at) AS DATE) AS export_month
  FROM mrows m JOIN (SELECT DISTINCT message_id, exported_at FROM mail_items) USING (message_id)
),
touched AS (SELECT mailbox, archive_year, export_month AS last_month, count(*) AS new_messages FROM dated GROUP BY ALL),
in_period AS (
  SELECT d.*, DATE '2000-01-01' AS first_month, last_month FROM touched t
  JOIN dated d ON d.mailbox = t.mailbox AND d.archive_year = t.archive_year AND export_month <= last_month
),
{{period_numbers}}
SELECT last_month AS export_month, mailbox, archive_year, new_messages, emails, distinct_queries, media_queries, final_replies,
  direct_replies, crm_queries, follow_ups, avg_close_seconds
FROM numbers JOIN touched USING (mailbox, archive_year, last_month)
