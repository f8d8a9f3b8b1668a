-- The nine labelled report metrics per archive year, values as text.
WITH {{report_rows}},
k AS (
  SELECT archive_year,
    count(*) AS emails,
    count(DISTINCT ticket_id) + max(CASE WHEN ticket_id IS NULL THEN 1 ELSE 0 END) AS distinct_queries,
    count(DISTINCT ticket_id) FILTER (WHERE is_final_reply AND is_crm)
      + coalesce(max(CASE WHEN ticket_id IS NULL THEN 1 ELSE 0 END) FILTER (WHERE is_final_reply AND is_crm), 0)
      AS crm_queries,
    count(*) FILTER (WHERE is_final_reply)
      + coalesce(count(DISTINCT thread_key) FILTER (WHERE is_media), 0) AS final_replies,
    count(*) FILTER (WHERE is_final_reply AND is_direct_reply) AS direct_replies,
    coalesce(count(DISTINCT thread_key) FILTER (WHERE is_media), 0) AS media_queries
  FROM rows GROUP BY archive_year
),
groups AS (
  SELECT archive_year, count(*) AS n FROM rows
  WHERE is_final_reply AND recipients IS NOT NULL
  GROUP BY archive_year, recipients, ticket_id
),
f AS (
  SELECT k.archive_year, coalesce(sum(g.n - 1), 0) AS follow_ups
  FROM k LEFT JOIN groups g USING (archive_year) GROUP BY k.archive_year
),
spans AS (
  SELECT archive_year, thread_key, min(sent_at) AS first_sent, max(sent_at) AS last_sent
  FROM rows WHERE thread_key IS NOT NULL AND regular GROUP BY archive_year, thread_key
),
c AS (
  SELECT archive_year, CAST(floor(avg(turnaround_seconds)) AS BIGINT) AS avg_seconds
  FROM {{turnaround:spans}}
  WHERE turnaround_seconds > 0 AND turnaround_seconds < 2592000
  GROUP BY archive_year
),
w AS (
  SELECT k.*, f.follow_ups,
    CASE WHEN final_replies <> 0 THEN
      CAST(round_even(CAST(direct_replies AS DOUBLE) * 100 / final_replies * 100, 0) / 100 AS VARCHAR) || ' %'
    END AS share_text,
    CASE WHEN c.avg_seconds IS NOT NULL THEN
      left(printf('%d days %02d:%02d:%02d', c.avg_seconds // 86400, (c.avg_seconds % 86400) // 3600,
                  (c.avg_seconds % 3600) // 60, c.avg_seconds % 60), 9) || ' hours' END AS avg_label
  FROM k JOIN f USING (archive_year) LEFT JOIN c USING (archive_year)
)
SELECT archive_year, position, metric, value FROM (
  SELECT archive_year, 1 AS position, 'N. of emails (internal exchanges included)' AS metric, CAST(emails AS VARCHAR) AS value FROM w
  UNION ALL SELECT archive_year, 2, 'N. of distinct queries (queries without ID not counted)', CAST(distinct_queries AS VARCHAR) FROM w
  UNION ALL SELECT archive_year, 3, 'N. of queries from CRM', CAST(crm_queries AS VARCHAR) FROM w
  UNION ALL SELECT archive_year, 4, 'N. of follow-ups', CAST(follow_ups AS VARCHAR) FROM w
  UNION ALL SELECT archive_year, 5, 'N. of final replies (follow-ups included)', CAST(final_replies AS VARCHAR) FROM w
  UNION ALL SELECT archive_year, 6, 'N. of direct replies to user (without help of BA)', CAST(direct_replies AS VARCHAR) FROM w
  UNION ALL SELECT archive_year, 7, 'Relative n. of direct replies', share_text FROM w
  UNION ALL SELECT archive_year, 8, 'N. of media queries', CAST(media_queries AS VARCHAR) FROM w
  UNION ALL SELECT archive_year, 9, 'Average time needed to close a query', avg_label FROM w
)
