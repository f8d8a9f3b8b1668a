-- Final direct replies per area.
WITH {{report_rows}}
SELECT archive_year, area, CAST(count(*) AS BIGINT) AS direct_replies
FROM rows WHERE is_final_reply AND is_direct_reply GROUP BY archive_year, area
