-- Archived mail items per sender rule.
WITH RECURSIVE {{archived}}
SELECT a.mailbox, a.archive_year, s.sender_rule AS rule, CAST(count(*) AS BIGINT) AS items,
       CAST(count(*) FILTER (WHERE s.sender IS NULL) AS BIGINT) AS no_address
FROM senders s JOIN arch a USING (folder_id)
GROUP BY ALL
