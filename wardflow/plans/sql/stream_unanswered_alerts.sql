WITH clock AS (
  SELECT greatest((SELECT max(created_at) FROM alerts), (SELECT max(requested_at) FROM alert_acks)) AS now
), asked AS (
  SELECT alert_id, min(requested_at) AS answered_at FROM alert_acks GROUP BY alert_id
)
SELECT a.id AS alert_id, a.patient_id, a.created_at + INTERVAL 10 MINUTE AS due_at, k.answered_at
FROM alerts a LEFT JOIN asked k ON k.alert_id = a.id
WHERE a.severity = 'CRITICAL' AND a.created_at + INTERVAL 10 MINUTE < (SELECT now FROM clock)
  AND (k.answered_at > a.created_at + INTERVAL 10 MINUTE OR (k.answered_at IS NULL AND a.acknowledged = false))
