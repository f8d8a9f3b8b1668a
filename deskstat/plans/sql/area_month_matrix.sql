-- Final replies per area in one column per month; NULL where none.
WITH {{report_rows}}
SELECT archive_year, area,
  CAST(nullif(count(*) FILTER (WHERE month = 1), 0) AS BIGINT) AS m01,
  CAST(nullif(count(*) FILTER (WHERE month = 2), 0) AS BIGINT) AS m02,
  CAST(nullif(count(*) FILTER (WHERE month = 3), 0) AS BIGINT) AS m03,
  CAST(nullif(count(*) FILTER (WHERE month = 4), 0) AS BIGINT) AS m04,
  CAST(nullif(count(*) FILTER (WHERE month = 5), 0) AS BIGINT) AS m05,
  CAST(nullif(count(*) FILTER (WHERE month = 6), 0) AS BIGINT) AS m06,
  CAST(nullif(count(*) FILTER (WHERE month = 7), 0) AS BIGINT) AS m07,
  CAST(nullif(count(*) FILTER (WHERE month = 8), 0) AS BIGINT) AS m08,
  CAST(nullif(count(*) FILTER (WHERE month = 9), 0) AS BIGINT) AS m09,
  CAST(nullif(count(*) FILTER (WHERE month = 10), 0) AS BIGINT) AS m10,
  CAST(nullif(count(*) FILTER (WHERE month = 11), 0) AS BIGINT) AS m11,
  CAST(nullif(count(*) FILTER (WHERE month = 12), 0) AS BIGINT) AS m12
FROM rows WHERE is_final_reply GROUP BY archive_year, area
