-- Non-spam and spam rows per archive year.
WITH {{report_rows}}
SELECT archive_year,
       CAST(count(*) FILTER (WHERE NOT coalesce(contains(folder_path, 'Spam') OR contains(folder_path, 'spam'), false)) AS BIGINT) AS kept,
       CAST(count(*) FILTER (WHERE coalesce(contains(folder_path, 'Spam') OR contains(folder_path, 'spam'), false)) AS BIGINT) AS dropped
FROM typed GROUP BY archive_year
