-- Rows and distinct paths per business area.
WITH {{report_rows}}
SELECT archive_year, area, CAST(count(*) AS BIGINT) AS messages,
       CAST(count(DISTINCT folder_path) AS BIGINT) AS paths
FROM rows GROUP BY archive_year, area
