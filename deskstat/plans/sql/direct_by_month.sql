-- Final direct replies per month of year.
WITH {{report_rows}}
SELECT archive_year, month, CAST(count(*) AS BIGINT) AS replies
FROM rows WHERE is_final_reply AND is_direct_reply GROUP BY archive_year, month
