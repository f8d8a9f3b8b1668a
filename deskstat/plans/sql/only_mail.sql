-- Mail items (class 43), once each.
SELECT DISTINCT message_id, mailbox, archive_year FROM mail_items WHERE item_class = 43
