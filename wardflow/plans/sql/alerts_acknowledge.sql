WITH r AS (
  SELECT alert_id, min(requested_at) AS t, count(*) AS n FROM alert_acks WHERE alert_id IS NOT NULL GROUP BY alert_id
)
SELECT a.id, CASE WHEN coalesce(a.acknowledged, false) OR r.n IS NOT NULL THEN true ELSE a.acknowledged END AS acknowledged,
       r.t AS acknowledged_at, CAST(coalesce(r.n, 0) AS BIGINT) AS requests
FROM alerts a LEFT JOIN r ON a.id = r.alert_id
