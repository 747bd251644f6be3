WITH linked AS (
  SELECT a.id AS alert_id, s.id AS score_id, a.severity, a.message, a.patient_id, s.patient_id AS spid,
         s.score, s.risk_level
  FROM alerts a JOIN ews_scores s ON a.ews_score_id = s.id
)
SELECT 'below_threshold' AS issue, alert_id, score_id FROM linked WHERE score < 5
UNION ALL
SELECT 'wrong_severity', alert_id, score_id FROM linked
 WHERE severity IS DISTINCT FROM (CASE WHEN score >= 12 THEN 'CRITICAL' ELSE 'WARNING' END)
UNION ALL
SELECT 'wrong_message', alert_id, score_id FROM linked
 WHERE message IS DISTINCT FROM ('EWS score ' || score || ' (' || risk_level || ') for patient ' || spid)
UNION ALL
SELECT 'wrong_patient', alert_id, score_id FROM linked WHERE patient_id IS DISTINCT FROM spid
UNION ALL
SELECT 'missing_alert', CAST(NULL AS BIGINT), s.id FROM ews_scores s
 WHERE s.score >= 5 AND NOT EXISTS (SELECT 1 FROM alerts a WHERE a.ews_score_id = s.id)
