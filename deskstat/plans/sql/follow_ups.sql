-- Extra final replies per (recipients, ticket) group.
WITH {{report_rows}},
groups AS (
  SELECT archive_year, count(*) AS n FROM rows
  WHERE is_final_reply AND recipients IS NOT NULL
  GROUP BY archive_year, recipients, ticket_id
),
years AS (SELECT DISTINCT archive_year FROM rows)
SELECT y.archive_year, CAST(coalesce(sum(g.n - 1), 0) AS BIGINT) AS follow_ups
FROM years y LEFT JOIN groups g USING (archive_year) GROUP BY y.archive_year
