SELECT a.id AS alert_id, a.ews_score_id, s.id IS NOT NULL AS matched, s.score, s.window_start,
       s.window_end, CASE WHEN s.id IS NULL THEN NULL ELSE coalesce(a.patient_id = s.patient_id, false) END AS same_patient
FROM alerts a LEFT JOIN ews_scores s ON a.ews_score_id = s.id
