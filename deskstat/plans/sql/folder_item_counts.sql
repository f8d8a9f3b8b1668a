-- Items per folder, directly and in the whole subtree.
WITH RECURSIVE up(folder_id, ancestor_id, parent_id) AS (
  SELECT folder_id, folder_id, parent_id FROM mail_folders
  UNION ALL
  SELECT u.folder_id, t.folder_id, t.parent_id FROM up u JOIN mail_folders t ON t.folder_id = u.parent_id
),
items AS (SELECT DISTINCT message_id, folder_id FROM mail_items),
direct AS (SELECT folder_id, count(*) AS n FROM items GROUP BY folder_id),
subtree AS (
  SELECT u.ancestor_id AS folder_id, sum(d.n) AS n FROM up u JOIN direct d USING (folder_id)
  GROUP BY u.ancestor_id
)
SELECT f.folder_id, f.path, CAST(coalesce(d.n, 0) AS BIGINT) AS direct_items,
       CAST(coalesce(s.n, 0) AS BIGINT) AS subtree_items
FROM mail_folders f LEFT JOIN direct d USING (folder_id) LEFT JOIN subtree s USING (folder_id)
