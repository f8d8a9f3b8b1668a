-- Folders and messages below an archive root that each excluded folder name would lose.
WITH RECURSIVE {{archived}},
below(mailbox, archive_year, folder_id, names) AS (
  SELECT r.mailbox, r.archive_year, f.folder_id, [f.name]
  FROM roots r JOIN mail_folders f ON f.parent_id = r.root_id
  UNION ALL
  SELECT b.mailbox, b.archive_year, f.folder_id, list_append(b.names, f.name)
  FROM below b JOIN mail_folders f ON f.parent_id = b.folder_id
),
lost AS (
  SELECT mailbox, archive_year, folder_id, unnest(list_distinct(names)) AS name FROM below
),
filed AS (
  SELECT m.folder_id, count(*) AS messages, count(*) FILTER (WHERE a.is_final_reply) AS final_replies
  FROM accepted a JOIN mail m USING (message_id) GROUP BY m.folder_id
)
SELECT mailbox, archive_year, name, count(*) AS folders,
       CAST(coalesce(sum(messages), 0) AS BIGINT) AS messages,
       CAST(coalesce(sum(final_replies), 0) AS BIGINT) AS final_replies
FROM lost LEFT JOIN filed USING (folder_id)
GROUP BY mailbox, archive_year, name
