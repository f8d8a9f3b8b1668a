-- Scanned folders of every archive root.
WITH RECURSIVE {{archived}}
SELECT root_id, folder_id, depth, path FROM scanned
