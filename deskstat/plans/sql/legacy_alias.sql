-- Alias at the end of the raw sender address, and whether it is a legacy account.
WITH a AS (
  SELECT DISTINCT message_id, string_split(string_split(sender_address, '/')[-1], '=')[-1] AS alias
  FROM mail_items WHERE sender_address IS NOT NULL
)
SELECT message_id, alias, coalesce(upper(left(alias, 4)) = 'ESCM', false) AS is_escm FROM a
