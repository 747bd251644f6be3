SELECT CAST(row_number() OVER (ORDER BY created_at DESC NULLS LAST, id DESC) AS BIGINT) AS position,
       id, patient_id, ews_score_id, severity, message, created_at
FROM alerts WHERE acknowledged = false
