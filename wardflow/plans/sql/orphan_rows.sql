SELECT 'vital_signs.patient_id' AS relation, id AS row_id, patient_id AS missing_value FROM vital_signs
 WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL)
UNION ALL
SELECT 'ews_scores.patient_id', id, patient_id FROM ews_scores
 WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL)
UNION ALL
SELECT 'alerts.patient_id', id, patient_id FROM alerts
 WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL)
UNION ALL
SELECT 'alerts.ews_score_id', id, CAST(ews_score_id AS VARCHAR) FROM alerts
 WHERE ews_score_id IS NOT NULL AND ews_score_id NOT IN (SELECT id FROM ews_scores WHERE id IS NOT NULL)
UNION ALL
SELECT 'alert_acks.alert_id', request_id, CAST(alert_id AS VARCHAR) FROM alert_acks
 WHERE alert_id IS NOT NULL AND alert_id NOT IN (SELECT id FROM alerts WHERE id IS NOT NULL)
