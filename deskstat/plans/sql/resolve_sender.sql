-- Sender of every mail item through the directory fallback chain.
WITH RECURSIVE {{archived}}
SELECT message_id, sender, sender_rule AS rule FROM senders
