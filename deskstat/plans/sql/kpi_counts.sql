-- Headline counts per archive year.
WITH {{report_rows}},
media AS (
  SELECT archive_year, count(DISTINCT thread_key) AS media_queries
  FROM rows WHERE is_media GROUP BY archive_year
),
base AS (
  SELECT archive_year,
    count(*) AS emails,
    count(DISTINCT ticket_id) AS distinct_tickets,
    max(CASE WHEN ticket_id IS NULL THEN 1 ELSE 0 END) AS no_id,
    count(*) FILTER (WHERE is_final_reply) AS final_reply_messages,
    count(*) FILTER (WHERE is_final_reply AND is_direct_reply) AS direct_replies,
    count(DISTINCT ticket_id) FILTER (WHERE is_final_reply AND is_crm) AS crm_tickets,
    coalesce(max(CASE WHEN ticket_id IS NULL THEN 1 ELSE 0 END) FILTER (WHERE is_final_reply AND is_crm), 0) AS crm_no_id
  FROM rows GROUP BY archive_year
)
SELECT b.archive_year,
  CAST(emails AS BIGINT) AS emails,
  CAST(distinct_tickets + no_id AS BIGINT) AS distinct_queries,
  CAST(distinct_tickets AS BIGINT) AS distinct_tickets,
  CAST(coalesce(media_queries, 0) AS BIGINT) AS media_queries,
  CAST(final_reply_messages AS BIGINT) AS final_reply_messages,
  CAST(final_reply_messages + coalesce(media_queries, 0) AS BIGINT) AS final_replies,
  CAST(direct_replies AS BIGINT) AS direct_replies,
  CAST(crm_tickets + crm_no_id AS BIGINT) AS crm_queries
FROM base b LEFT JOIN media m USING (archive_year)
