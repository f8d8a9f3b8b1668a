-- Message rows as read back from the message files: empty text reads as NULL.
WITH RECURSIVE {{archived}}
SELECT mailbox, archive_year, sent_at, ticket_id, nullif(subject, '') AS subject,
  nullif(sender, '') AS sender, nullif(recipients, '') AS recipients, nullif(body, '') AS body,
  nullif(cc, '') AS cc, nullif(folder_path, '') AS folder_path,
  nullif(conversation_id, '') AS conversation_id, is_final_reply, is_direct_reply, is_media,
  is_crm, month
FROM accepted
