-- Monthly messages, replies and threads of every mailbox archive.
WITH RECURSIVE {{archived}}
SELECT mailbox, archive_year, month, CAST(count(*) AS BIGINT) AS messages,
  CAST(count(*) FILTER (WHERE is_final_reply) AS BIGINT) AS final_replies,
  CAST(count(*) FILTER (WHERE is_final_reply AND is_direct_reply) AS BIGINT) AS direct_replies,
  CAST(count(DISTINCT thread_key) AS BIGINT) AS threads
FROM mrows GROUP BY mailbox, archive_year, month
