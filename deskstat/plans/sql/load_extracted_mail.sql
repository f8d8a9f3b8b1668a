-- Staged rows typed as the report reads them.
WITH {{report_rows}}
SELECT archive_year, sent_at, ticket_id, subject, sender, recipients, body, cc, folder_path,
       conversation_id, is_final_reply, is_direct_reply, is_media, is_crm, month
FROM typed
