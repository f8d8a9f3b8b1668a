-- Rows and distinct tickets (no id counting once) per flag combination.
WITH {{report_rows}}
SELECT archive_year, is_final_reply, is_direct_reply, is_media, is_crm,
       CAST(count(*) AS BIGINT) AS messages,
       CAST(count(DISTINCT ticket_id) + max(CASE WHEN ticket_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS tickets
FROM rows GROUP BY ALL
