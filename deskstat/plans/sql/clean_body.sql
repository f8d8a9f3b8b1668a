-- Bodies without double quotes.
SELECT DISTINCT message_id, replace(body, '"', '') AS body_clean
FROM mail_items WHERE body IS NOT NULL
