-- Folder paths with %2F written as a pipe.
SELECT folder_id, replace(path, '%2F', '|') AS folder_path FROM mail_folders
