-- Every mailbox item once, with its number of copies.
SELECT message_id, any_value(mailbox) AS mailbox, any_value(archive_year) AS archive_year,
  any_value(folder_id) AS folder_id, any_value(item_class) AS item_class,
  any_value(sent_at) AS sent_at, any_value(subject) AS subject, any_value(body) AS body,
  any_value(sender_entry_id) AS sender_entry_id, any_value(sender_address) AS sender_address,
  any_value(recipient_entry_ids) AS recipient_entry_ids, any_value(to_text) AS to_text,
  any_value(cc_text) AS cc_text, any_value(conversation_id) AS conversation_id,
  any_value(exported_at) AS exported_at, CAST(count(*) AS BIGINT) AS copies
FROM mail_items GROUP BY message_id
