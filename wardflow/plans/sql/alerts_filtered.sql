SELECT CAST(row_number() OVER (ORDER BY created_at DESC NULLS LAST, id DESC) AS INTEGER) AS position,
       id, patient_id, ews_score_id, alert_type, severity, message, acknowledged, created_at
FROM (
  SELECT * FROM alerts WHERE severity = 'CRITICAL' AND acknowledged = false
  ORDER BY created_at DESC NULLS LAST, id DESC LIMIT 50
)
