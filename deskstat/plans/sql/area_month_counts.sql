-- Final replies per area and month of year.
WITH {{report_rows}}
SELECT archive_year, area, month, CAST(count(*) AS BIGINT) AS replies
FROM rows WHERE is_final_reply GROUP BY archive_year, area, month
