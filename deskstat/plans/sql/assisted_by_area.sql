-- Final replies that are neither direct nor media, per area.
WITH {{report_rows}}
SELECT archive_year, area, CAST(count(*) AS BIGINT) AS queries
FROM rows WHERE is_final_reply AND NOT is_direct_reply AND NOT is_media
GROUP BY archive_year, area
