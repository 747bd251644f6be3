WITH linked AS (
  SELECT s.patient_id, s.window_start, a.severity, a.message, a.created_at, a.id,
         coalesce(a.acknowledged, false) OR a.id IN (SELECT alert_id FROM alert_acks) AS acknowledged
  FROM alerts a JOIN ews_scores s ON s.id = a.ews_score_id
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY patient_id, window_start, severity ORDER BY created_at ASC NULLS LAST, id) AS rn,
         count(*) OVER (PARTITION BY patient_id, window_start, severity) AS merged,
         bool_or(acknowledged) OVER (PARTITION BY patient_id, window_start, severity) AS any_acknowledged
  FROM linked
)
SELECT patient_id || ':' || CAST(floor(epoch_us(window_start) / 1000000) AS BIGINT) || ':' || severity AS alert_id,
       patient_id, window_start, severity, message, any_acknowledged AS acknowledged, created_at, merged
FROM ranked WHERE rn = 1
