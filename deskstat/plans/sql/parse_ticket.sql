-- Ticket id, cut subject and flags of every cleaned subject.
WITH c AS (
  SELECT DISTINCT message_id,
    replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(
      subject, ',', ''), '''', ''), '"', ''), '[EXT] ', ''), 'RE:', ''), 'FW:', ''),
      'Input needed: ', ''), 'Re: ', ''), 'R:', ''), '[EXT]: ', '') AS s
  FROM mail_items WHERE subject IS NOT NULL
),
t AS (
  SELECT message_id, s,
    contains(s, '(#') AS is_crm,
    contains(s, '(#') AND len(string_split(string_split(s, '(#')[2], '- ')) < 2 AS malformed
  FROM c
)
SELECT message_id,
  CASE WHEN malformed THEN NULL
       WHEN is_crm THEN nullif(string_split(string_split(string_split(s, '(#')[2], '- ')[2], ')')[1], '')
       WHEN contains(s, 'REQ-') THEN 'REQ-' || left(string_split(s, 'REQ-')[2], 8)
  END AS ticket_id,
  CASE WHEN malformed THEN NULL
       WHEN is_crm THEN string_split(s, '(#')[1]
       WHEN contains(s, 'REQ-') THEN string_split(s, 'REQ-')[1]
       ELSE s
  END AS subject_cut,
  is_crm, malformed
FROM t
