-- Sent time as message-file text, and its month.
WITH RECURSIVE {{archived}}
SELECT message_id, strftime(sent_at, '%Y/%m/%d %H:%M:%S') AS sent_text, month,
       lpad(CAST(month AS VARCHAR), 2, '0') AS months_text
FROM accepted
