-- Headline numbers of each mailbox for every run of months, from the period's messages.
WITH RECURSIVE {{archived}},
dated AS (SELECT * EXCLUDE (archive_year), 0 AS archive_year, CAST(date_trunc('month', sent_at) AS DATE) AS month_sent FROM mrows),
months AS (SELECT DISTINCT mailbox, month_sent FROM dated),
periods AS (
  SELECT a.mailbox, a.month_sent AS first_month, b.month_sent AS last_month
  FROM months a JOIN months b ON a.mailbox = b.mailbox AND a.month_sent <= b.month_sent
),
in_period AS (
  SELECT d.*, first_month, last_month FROM periods p
  JOIN dated d ON d.mailbox = p.mailbox AND month_sent BETWEEN first_month AND last_month
),
{{period_numbers}}
SELECT mailbox, first_month, last_month, emails, distinct_queries, distinct_tickets, media_queries, final_reply_messages,
  final_replies, direct_replies, crm_queries, follow_ups, avg_close_seconds
FROM numbers
