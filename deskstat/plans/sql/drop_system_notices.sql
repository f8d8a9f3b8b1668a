-- Bounce and recall notices by raw subject.
SELECT DISTINCT message_id,
  contains(subject, 'Undeliverable:') OR contains(subject, 'Message Recall') AS is_notice
FROM mail_items WHERE subject IS NOT NULL
