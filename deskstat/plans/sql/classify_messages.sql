-- The four flags of every mail item with a resolved sender.
WITH RECURSIVE {{archived}}
SELECT c.message_id, c.is_final_reply,
  coalesce(contains(f.path, 'Direct Replies'), false) AS is_direct_reply,
  coalesce(contains(f.path, 'Media'), false) AS is_media,
  c.is_crm
FROM classified c LEFT JOIN mail_folders f USING (folder_id)
WHERE c.sender IS NOT NULL
