WITH hours AS (
  SELECT unnest(generate_series(TIMESTAMPTZ '2025-06-02 00:00:00+00', TIMESTAMPTZ '2025-06-09 00:00:00+00', INTERVAL 1 HOUR)) AS as_of
), latest AS (
  SELECT as_of, score, risk_level FROM (
    SELECT h.as_of, s.*, row_number() OVER (PARTITION BY h.as_of, s.patient_id
             ORDER BY s.window_start DESC, s.created_at DESC, s.id DESC) AS rn
    FROM hours h JOIN ews_scores s ON s.created_at <= h.as_of) WHERE rn = 1
), levels AS (
  SELECT as_of, risk_level, CAST(count(*) AS BIGINT) AS n, sum(score) AS total FROM latest GROUP BY ALL
), figures AS (
  SELECT as_of, CAST(sum(n) AS BIGINT) AS n, CAST(sum(total) AS BIGINT) AS total,
         map_from_entries(list((risk_level, n) ORDER BY risk_level)) AS by_risk
  FROM levels GROUP BY as_of
), asked AS (
  SELECT alert_id, min(requested_at) AS at FROM alert_acks GROUP BY alert_id
), active AS (
  SELECT h.as_of, CAST(count(*) AS BIGINT) AS n
  FROM hours h JOIN alerts a ON a.created_at <= h.as_of LEFT JOIN asked k ON k.alert_id = a.id
  WHERE k.at > h.as_of OR (k.at IS NULL AND a.acknowledged = false) GROUP BY h.as_of
)
SELECT h.as_of, coalesce(f.n, 0) AS scored_patients,
       coalesce(floor((200 * f.total + f.n) / (2 * f.n)) / 100.0, 0.0) AS avg_score,
       coalesce(f.by_risk, MAP {}) AS patients_by_risk, coalesce(a.n, 0) AS active_alerts
FROM hours h LEFT JOIN figures f USING (as_of) LEFT JOIN active a USING (as_of)
