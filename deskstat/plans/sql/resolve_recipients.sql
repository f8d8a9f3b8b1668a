-- Recipient text of every mail item with a sender and the To text it needs.
WITH RECURSIVE {{archived}}
SELECT message_id, recipients FROM parsed
WHERE sender IS NOT NULL AND NOT (needs_to_text AND to_text IS NULL)
