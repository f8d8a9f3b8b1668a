-- Final replies per area.
WITH {{report_rows}}
SELECT archive_year, area, CAST(count(*) AS BIGINT) AS final_replies
FROM rows WHERE is_final_reply GROUP BY archive_year, area
