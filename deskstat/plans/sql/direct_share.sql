-- Direct replies as a share of final replies, with the percentage text.
WITH {{report_rows}},
k AS (
  SELECT archive_year,
    count(*) FILTER (WHERE is_final_reply AND is_direct_reply) AS direct_replies,
    count(*) FILTER (WHERE is_final_reply)
      + coalesce(count(DISTINCT thread_key) FILTER (WHERE is_media), 0) AS final_replies
  FROM rows GROUP BY archive_year
),
s AS (
  SELECT archive_year,
    CASE WHEN final_replies <> 0 THEN CAST(direct_replies AS DOUBLE) * 100 / final_replies END AS share
  FROM k
)
SELECT archive_year, share, round_even(share * 100, 0) / 100 AS share_rounded,
       CAST(round_even(share * 100, 0) / 100 AS VARCHAR) || ' %' AS share_text
FROM s
