-- Final replies per ticket system named in the subject.
WITH RECURSIVE {{archived}}
SELECT mailbox, archive_year, month,
  CASE WHEN is_crm THEN 'crm' WHEN starts_with(ticket_id, 'REQ-') THEN 'request' ELSE 'none' END AS system,
  CAST(count(*) AS BIGINT) AS replies, CAST(count(DISTINCT ticket_id) AS BIGINT) AS tickets
FROM mrows WHERE is_final_reply GROUP BY ALL
