-- Raw subjects with the ten tokens removed in order.
SELECT DISTINCT message_id,
  replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(
    subject, ',', ''), '''', ''), '"', ''), '[EXT] ', ''), 'RE:', ''), 'FW:', ''),
    'Input needed: ', ''), 'Re: ', ''), 'R:', ''), '[EXT]: ', '') AS subject_clean
FROM mail_items WHERE subject IS NOT NULL
