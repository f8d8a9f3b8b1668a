typed AS (
  SELECT
    archive_year,
    CAST(strptime(received_time, '%Y/%m/%d %H:%M:%S') AS TIMESTAMP) AS sent_at,
    CASE WHEN id IN ('', 'NA', 'nan', 'NaN') THEN NULL ELSE id END AS ticket_id,
    nullif(subject, '') AS subject,
    nullif(sender, '') AS sender,
    nullif(recipients, '') AS recipients,
    nullif(body, '') AS body,
    nullif(cc, '') AS cc,
    nullif(full_path, '') AS folder_path,
    nullif(conversation_id, '') AS conversation_id,
    coalesce(is_final_reply = 'True', false) AS is_final_reply,
    coalesce(is_direct_reply = 'True', false) AS is_direct_reply,
    coalesce(is_media = 'True', false) AS is_media,
    coalesce(is_crm = 'True', false) AS is_crm,
    CAST(months AS INTEGER) AS month
  FROM extracted_mail
),
rows AS (
  SELECT *,
    coalesce(ticket_id, conversation_id) AS thread_key,
    string_split(folder_path, '\')[-1] AS area,
    NOT coalesce(contains(folder_path, 'Additional') OR contains(folder_path, 'Media'), false)
      AS regular
  FROM typed
  WHERE NOT coalesce(contains(folder_path, 'Spam') OR contains(folder_path, 'spam'), false)
)
