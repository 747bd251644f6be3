WITH first_ack AS (
  SELECT alert_id, min(requested_at) AS t FROM alert_acks WHERE alert_id IS NOT NULL GROUP BY alert_id
), a AS (
  SELECT p.ward, to_timestamp(floor(epoch_us(al.created_at) / 3600000000) * 3600) AS hour_start,
         al.acknowledged, al.severity, f.t, epoch_us(f.t) - epoch_us(al.created_at) AS us
  FROM alerts al JOIN patients p ON al.patient_id = p.patient_id
  LEFT JOIN first_ack f ON al.id = f.alert_id
  WHERE al.created_at IS NOT NULL
)
SELECT ward, hour_start, CAST(count(*) AS BIGINT) AS alerts,
       CAST(count(*) FILTER (WHERE acknowledged = false) AS BIGINT) AS open,
       CAST(count(*) FILTER (WHERE severity = 'CRITICAL') AS BIGINT) AS critical,
       CAST(count(t) AS BIGINT) AS requested,
       sum(us) / count(t) / 60000000.0 AS mean_ack_minutes
FROM a GROUP BY ward, hour_start
