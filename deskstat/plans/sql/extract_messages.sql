-- Accepted message rows of every archive.
WITH RECURSIVE {{archived}}
SELECT * FROM accepted
