-- Report rows inside and outside the regular scope.
WITH {{report_rows}}
SELECT archive_year,
       CAST(count(*) FILTER (WHERE regular) AS BIGINT) AS regular,
       CAST(count(*) FILTER (WHERE NOT regular) AS BIGINT) AS excluded
FROM rows GROUP BY archive_year
