-- Distinct queries of each mailbox in every month and quarter of the year, over all years together.
WITH RECURSIVE {{archived}},
seasonal AS (
  SELECT *, unnest([strftime(sent_at, '%b'), 'Q' || quarter(sent_at), 'all']) AS season FROM mrows
)
SELECT mailbox, season, count(DISTINCT thread_key) AS threads,
  count(DISTINCT ticket_id) + max(CAST(ticket_id IS NULL AS INTEGER)) AS distinct_queries,
  count(DISTINCT ticket_id) AS distinct_tickets,
  count(DISTINCT thread_key) FILTER (is_media) AS media_queries,
  count(DISTINCT ticket_id) FILTER (is_final_reply AND is_crm) AS crm_queries
FROM seasonal GROUP BY ALL
