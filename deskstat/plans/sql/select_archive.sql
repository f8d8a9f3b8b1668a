-- Items filed in scanned archive folders, once each.
WITH RECURSIVE {{archived}}
SELECT m.message_id, a.mailbox, a.archive_year, m.folder_id
FROM mail m JOIN arch a USING (folder_id)
