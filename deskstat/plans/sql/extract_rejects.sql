-- Archived mail items that extraction refuses, with the first reason.
WITH RECURSIVE {{archived}}
SELECT message_id, mailbox, archive_year, folder_id, reason FROM judged WHERE reason IS NOT NULL
