WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY patient_id, window_start
              ORDER BY created_at DESC NULLS LAST, id DESC) AS rn FROM ews_scores) WHERE rn = 1
)
SELECT p.risk_level AS from_risk, c.risk_level AS to_risk, CAST(count(*) AS BIGINT) AS transitions
FROM cur c JOIN cur p ON c.patient_id = p.patient_id AND p.window_start = c.window_start - INTERVAL 5 MINUTE
GROUP BY 1, 2
