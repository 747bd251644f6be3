WITH a AS (
  SELECT s.patient_id, s.window_start, a.severity, a.created_at, a.acknowledged
  FROM alerts a JOIN ews_scores s ON a.ews_score_id = s.id WHERE a.created_at IS NOT NULL
), g AS (
  SELECT patient_id, window_start,
         min(created_at) FILTER (WHERE severity = 'WARNING') AS first_warning_at,
         min(created_at) FILTER (WHERE severity = 'CRITICAL') AS first_critical_at,
         bool_or(coalesce(acknowledged, false)) FILTER (WHERE severity = 'WARNING') AS acked_warning
  FROM a GROUP BY 1, 2
)
SELECT * FROM g WHERE first_warning_at < first_critical_at
