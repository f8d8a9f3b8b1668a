-- Thread key of every (ticket id, conversation id) pair.
WITH {{report_rows}}
SELECT archive_year, ticket_id, conversation_id, any_value(thread_key) AS thread_key,
       CAST(count(*) AS BIGINT) AS messages
FROM rows GROUP BY archive_year, ticket_id, conversation_id
