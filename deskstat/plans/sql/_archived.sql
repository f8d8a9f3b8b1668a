mail AS (
  SELECT * EXCLUDE (_copy) FROM (
    SELECT *, row_number() OVER (PARTITION BY message_id) AS _copy FROM mail_items)
  WHERE _copy = 1
),
roots AS (
  SELECT f.folder_id AS root_id, g.name AS mailbox,
         CAST(regexp_extract(f.name, '^\* Archive ([0-9]{4})$', 1) AS INTEGER) AS archive_year,
         f.path AS root_path
  FROM mail_folders f
  JOIN mail_folders p ON f.parent_id = p.folder_id
  JOIN mail_folders g ON p.parent_id = g.folder_id
  WHERE regexp_matches(f.name, '^\* Archive [0-9]{4}$') AND p.name = 'Inbox' AND g.parent_id IS NULL
),
walk(root_id, folder_id, depth, path) AS (
  SELECT r.root_id, f.folder_id, 1, f.path FROM roots r JOIN mail_folders f ON f.parent_id = r.root_id
  UNION ALL
  SELECT w.root_id, f.folder_id, w.depth + 1, f.path
  FROM walk w JOIN mail_folders f ON f.parent_id = w.folder_id
),
scanned AS (
  SELECT root_id, folder_id, CAST(depth AS INTEGER) AS depth, path FROM walk
  UNION ALL
  SELECT root_id, root_id, 0, root_path FROM roots r
  WHERE NOT EXISTS (SELECT 1 FROM walk w WHERE w.root_id = r.root_id)
),
arch AS (
  SELECT s.folder_id, r.mailbox, r.archive_year, replace(s.path, '%2F', '|') AS folder_path
  FROM scanned s JOIN roots r USING (root_id)
),
resolved AS (
  SELECT m.*, b.entry_id AS _entry, b.kind AS _kind, b.smtp AS _smtp,
    string_split(string_split(m.sender_address, '/')[-1], '=')[-1] AS _alias
  FROM mail m LEFT JOIN address_book b ON b.entry_id = m.sender_entry_id
  WHERE m.item_class = 43
),
senders AS (
  SELECT *,
    CASE
      WHEN sender_entry_id IS NULL THEN 'unknown'
      WHEN _kind = 'user' AND coalesce(_smtp, '') <> '' THEN _smtp
      WHEN _kind = 'user' AND sender_address IS NULL THEN 'unknown'
      WHEN _kind = 'user' AND upper(left(_alias, 4)) = 'ESCM' THEN _alias
      WHEN _kind = 'user' THEN 'internal'
      WHEN _kind = 'list' THEN _smtp
      WHEN _entry IS NULL THEN sender_address
    END AS sender,
    CASE
      WHEN sender_entry_id IS NULL THEN 'none'
      WHEN _kind = 'user' AND coalesce(_smtp, '') <> '' THEN 'user'
      WHEN _kind = 'user' AND sender_address IS NULL THEN 'unknown'
      WHEN _kind = 'user' AND upper(left(_alias, 4)) = 'ESCM' THEN 'legacy'
      WHEN _kind = 'user' THEN 'internal'
      WHEN _kind = 'list' THEN 'list'
      ELSE 'outside'
    END AS sender_rule
  FROM resolved
),
pieces AS (
  SELECT x.message_id, x.pos,
    CASE WHEN b.kind = 'user' THEN coalesce(b.smtp, '') ELSE x.to_text END AS piece,
    b.kind IS DISTINCT FROM 'user' AS wants_to_text
  FROM (SELECT message_id, to_text,
               unnest(recipient_entry_ids) AS entry,
               unnest(generate_series(1, len(recipient_entry_ids))) AS pos
        FROM mail WHERE item_class = 43) x
  LEFT JOIN address_book b ON b.entry_id = x.entry
),
joined AS (
  SELECT message_id, string_agg(piece, '; ' ORDER BY pos) AS joined_text,
         bool_or(wants_to_text) AS needs_to_text
  FROM pieces GROUP BY message_id
),
parsed AS (
  SELECT s.*, coalesce(j.needs_to_text, false) AS needs_to_text,
    nullif(replace(
      CASE WHEN coalesce(s.sender, '') = '' THEN j.joined_text
           ELSE replace(j.joined_text, s.sender, '') END, ' ;', ''), '') AS recipients,
    replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(
      s.subject, ',', ''), '''', ''), '"', ''), '[EXT] ', ''), 'RE:', ''), 'FW:', ''),
      'Input needed: ', ''), 'Re: ', ''), 'R:', ''), '[EXT]: ', '') AS subject_clean
  FROM senders s LEFT JOIN joined j USING (message_id)
),
ticketed AS (
  SELECT *,
    coalesce(contains(subject_clean, '(#'), false) AS is_crm,
    coalesce(contains(subject_clean, '(#'), false)
      AND len(string_split(coalesce(string_split(subject_clean, '(#')[2], ''), '- ')) < 2 AS malformed,
    CASE
      WHEN contains(subject_clean, '(#') THEN
        string_split(string_split(string_split(subject_clean, '(#')[2], '- ')[2], ')')[1]
      WHEN contains(subject_clean, 'REQ-') THEN
        'REQ-' || left(string_split(subject_clean, 'REQ-')[2], 8)
    END AS _ticket,
    CASE
      WHEN contains(subject_clean, '(#') THEN string_split(subject_clean, '(#')[1]
      WHEN contains(subject_clean, 'REQ-') THEN string_split(subject_clean, 'REQ-')[1]
      ELSE subject_clean
    END AS _cut
  FROM parsed
),
classified AS (
  SELECT t.*, d.desk_marker,
    CASE WHEN t.malformed THEN NULL ELSE nullif(t._ticket, '') END AS ticket_id,
    CASE WHEN t.malformed THEN NULL ELSE t._cut END AS subject_cut,
    coalesce(contains(t.sender, d.desk_marker), false)
      AND coalesce(contains(t.to_text, '@'), false) AS is_final_reply,
    coalesce(contains(t.subject, 'Undeliverable:') OR contains(t.subject, 'Message Recall'), false)
      AS is_notice
  FROM ticketed t LEFT JOIN mail_desks d ON d.mailbox = t.mailbox
),
judged AS (
  SELECT c.* EXCLUDE (mailbox, archive_year), a.mailbox, a.archive_year, a.folder_path,
    coalesce(contains(a.folder_path, 'Direct Replies'), false) AS is_direct_reply,
    coalesce(contains(a.folder_path, 'Media'), false) AS is_media,
    CASE
      WHEN c.needs_to_text AND c.to_text IS NULL THEN 'no_to_text'
      WHEN c.sender IS NULL THEN 'no_sender_address'
      WHEN c.body IS NULL THEN 'no_body'
      WHEN c.subject IS NULL THEN 'no_subject'
      WHEN c.malformed THEN 'malformed_ticket'
      WHEN coalesce(contains(c.sender, a_desk.desk_marker), false) AND c.to_text IS NULL THEN 'no_to_text'
      WHEN c.sent_at IS NULL THEN 'no_sent_at'
    END AS reason
  FROM classified c
  JOIN arch a USING (folder_id)
  LEFT JOIN mail_desks a_desk ON a_desk.mailbox = a.mailbox
),
accepted AS (
  SELECT message_id, mailbox, archive_year, sent_at, ticket_id, subject_cut AS subject, sender,
         recipients, replace(body, '"', '') AS body, cc_text AS cc, folder_path, conversation_id,
         is_final_reply, is_direct_reply, is_media, is_crm, CAST(month(sent_at) AS INTEGER) AS month
  FROM judged WHERE reason IS NULL AND NOT is_notice
),
mrows AS (
  SELECT *, coalesce(ticket_id, conversation_id) AS thread_key,
    string_split(folder_path, '\')[-1] AS area,
    NOT coalesce(contains(folder_path, 'Additional') OR contains(folder_path, 'Media'), false) AS regular
  FROM accepted
  WHERE NOT coalesce(contains(folder_path, 'Spam') OR contains(folder_path, 'spam'), false)
)
