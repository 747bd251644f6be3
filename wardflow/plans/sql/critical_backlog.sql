WITH open AS (
  SELECT a.id, a.patient_id, a.created_at,
         (epoch_us(TIMESTAMPTZ '2025-06-09 00:00:00+00') - epoch_us(a.created_at)) / 60000000.0 AS age_minutes
  FROM alerts a
  WHERE a.severity = 'CRITICAL' AND a.acknowledged = false AND a.created_at IS NOT NULL
    AND a.created_at <= TIMESTAMPTZ '2025-06-09 00:00:00+00'
    AND NOT EXISTS (SELECT 1 FROM alert_acks k WHERE k.alert_id = a.id
                    AND k.requested_at <= TIMESTAMPTZ '2025-06-09 00:00:00+00')
)
SELECT CAST(row_number() OVER (ORDER BY created_at, id) AS BIGINT) AS position, id, patient_id, created_at, age_minutes
FROM open
