-- Threads that any two months of a mailbox share, and those that only one of them has.
WITH RECURSIVE {{archived}},
active AS (
  SELECT DISTINCT mailbox, thread_key, CAST(date_trunc('month', sent_at) AS DATE) AS month_sent
  FROM mrows WHERE thread_key IS NOT NULL
),
months AS (SELECT mailbox, month_sent, count(*) AS n FROM active GROUP BY ALL),
shared AS (
  SELECT a.mailbox, a.month_sent AS month, b.month_sent AS later_month, count(*) AS continued
  FROM active a JOIN active b ON a.mailbox = b.mailbox AND a.thread_key = b.thread_key AND a.month_sent < b.month_sent
  GROUP BY ALL
)
SELECT a.mailbox, a.month_sent AS month, b.month_sent AS later_month, coalesce(continued, 0) AS continued,
  a.n - coalesce(continued, 0) AS ended, b.n - coalesce(continued, 0) AS started
FROM months a JOIN months b ON a.mailbox = b.mailbox AND a.month_sent < b.month_sent
LEFT JOIN shared s ON s.mailbox = a.mailbox AND s.month = a.month_sent AND s.later_month = b.month_sent
