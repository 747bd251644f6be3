WITH first_ack AS (
  SELECT alert_id, min(requested_at) AS t FROM alert_acks WHERE alert_id IS NOT NULL GROUP BY alert_id
), lat AS (
  SELECT a.severity, (epoch_us(f.t) - epoch_us(a.created_at)) AS us
  FROM alerts a JOIN first_ack f ON a.id = f.alert_id WHERE a.created_at IS NOT NULL
), ranked AS (
  SELECT severity, us, row_number() OVER (PARTITION BY severity ORDER BY us) AS rn,
         count(*) OVER (PARTITION BY severity) AS n
  FROM lat
)
SELECT severity, CAST(max(n) AS BIGINT) AS alerts,
       min(us) FILTER (WHERE rn = greatest(1, ceil(n * 0.5))) / 60000000.0 AS p50_minutes,
       min(us) FILTER (WHERE rn = greatest(1, ceil(n * 0.9))) / 60000000.0 AS p90_minutes,
       max(us) / 60000000.0 AS max_minutes
FROM ranked GROUP BY severity
