WITH a AS (
  SELECT patient_id, created_at, severity,
         lag(created_at) OVER (PARTITION BY patient_id ORDER BY created_at) AS prev
  FROM alerts WHERE created_at IS NOT NULL
), e AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR created_at - prev > INTERVAL 15 MINUTE THEN 1 ELSE 0 END)
             OVER (PARTITION BY patient_id ORDER BY created_at ROWS UNBOUNDED PRECEDING) AS ep
  FROM a
)
SELECT patient_id, min(created_at) AS episode_start, max(created_at) AS episode_end,
       CAST(count(*) AS BIGINT) AS alerts,
       CASE WHEN bool_or(severity = 'CRITICAL') THEN 'CRITICAL' ELSE 'WARNING' END AS max_severity
FROM e GROUP BY patient_id, ep
